-- uses: tariff_violations, rate_coverage
SELECT tariff_id FROM tariff_periods
EXCEPT SELECT tariff_id FROM tariff_violations
EXCEPT SELECT tariff_id FROM rate_coverage
