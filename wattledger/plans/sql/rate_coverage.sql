-- uses: stored_rates
SELECT tariff_id, tou,
       CASE WHEN r.tou IS NULL THEN 'no_rate' WHEN b.tou IS NULL THEN 'no_bucket' ELSE 'null_rate' END AS problem
FROM (FROM tariff_periods WHERE tou != 'note') b
FULL JOIN stored_rates r USING (tariff_id, tou)
WHERE b.tou IS NULL OR rate_zar_per_kwh IS NULL
