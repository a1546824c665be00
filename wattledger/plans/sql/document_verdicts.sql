-- uses: document_period_faults, document_objects, document_buckets, document_sites
-- The validation of configuration documents without its free-text column.
WITH sound_sites AS (
    SELECT document_id
    FROM document_sites
    GROUP BY document_id
    HAVING count(*) = count(DISTINCT entry ->> '$.meter') FILTER (
        (entry ->> '$.site') IS NOT NULL AND (entry ->> '$.provider') IS NOT NULL
        AND try_cast(entry ->> '$.allocation_pct' AS DOUBLE) BETWEEN 0 AND 100)
), sound_rates AS (
    SELECT document_id, list(e.key ORDER BY e.key)
    FROM document_objects, json_each(doc -> '$.wheeling_rates_zar_per_kwh') e
    GROUP BY document_id
    HAVING count(*) = count(*) FILTER (isfinite(try_cast(e.value ->> '$' AS DOUBLE)))
    INTERSECT
    SELECT tariff_id, list(tou ORDER BY tou) FROM document_buckets WHERE tou != 'note' GROUP BY tariff_id
)
SELECT document_id, CASE
    WHEN doc IS NULL THEN 'json'
    WHEN regexp_full_match(doc ->> '$.billing_month', '[0-9]{4}-(0[1-9]|1[0-2])') IS NOT TRUE THEN 'month'
    WHEN (regexp_extract(doc ->> '$.timezone', '\S+') IN (SELECT name FROM pg_timezone_names())) IS NOT TRUE
        THEN 'timezone'
    WHEN (doc ->> '$.generator.name') IS NULL OR (doc ->> '$.generator.meter') IS NULL
        OR (try_cast(doc ->> '$.generator.capacity_mw' AS DOUBLE) BETWEEN 5e-324 AND 1.7e308) IS NOT TRUE
            THEN 'generator'
    WHEN document_id NOT IN (FROM sound_sites) THEN 'sites'
    WHEN json_type(doc, '$.tou_periods_sast') IS DISTINCT FROM 'OBJECT' OR document_id IN (FROM document_period_faults)
        OR document_id NOT IN (SELECT tariff_id FROM document_buckets) THEN 'periods'
    WHEN document_id NOT IN (SELECT document_id FROM sound_rates) THEN 'rates'
    ELSE 'ok'
END AS verdict
FROM document_objects
