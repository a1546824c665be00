-- uses: document_verdicts, document_objects, document_buckets, document_sites
SELECT document_id, site_ord, doc ->> '$.billing_month' AS billing_month,
       regexp_extract(doc ->> '$.timezone', '\S+') AS zone_name, doc ->> '$.generator.name' AS generator_name,
       doc ->> '$.generator.meter' AS generator_meter,
       try_cast(doc ->> '$.generator.capacity_mw' AS DOUBLE) AS capacity_mw,
       entry ->> '$.site' AS site, entry ->> '$.meter' AS meter_id, entry ->> '$.provider' AS provider,
       try_cast(entry ->> '$.allocation_pct' AS DOUBLE) AS allocation_pct, tou AS catch_all
FROM document_verdicts
JOIN document_objects USING (document_id)
JOIN document_sites USING (document_id)
JOIN document_buckets ON tariff_id = document_id
WHERE verdict = 'ok' AND tou != 'note' AND NOT regexp_matches(coalesce(period_text, ''), '\d:\d\d\s*-\s*\d{1,2}:\d\d')
