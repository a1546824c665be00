-- uses: upload_manifest
SELECT *, CASE WHEN files_ok = 0 THEN 'error' WHEN overridden OR files_ok < files THEN 'warning'
       ELSE 'info' END AS severity
FROM (
    SELECT provider, zone_name, interval_minutes, unit, convention, register_kind, sign_rule, field_delimiter,
           decimal_mark, coalesce(documented_convention != convention, false) AS overridden, count(upload_id) AS files,
           count(data_rows) AS files_ok, coalesce(sum(data_rows), 0)::BIGINT AS data_rows
    FROM provider_contracts
    LEFT JOIN upload_manifest USING (provider)
    GROUP BY ALL
)
