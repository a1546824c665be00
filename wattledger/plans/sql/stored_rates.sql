SELECT * REPLACE (if(isfinite(rate_zar_per_kwh), rate_zar_per_kwh, NULL) AS rate_zar_per_kwh,
                  if(isfinite(grid_zar_per_kwh), grid_zar_per_kwh, NULL) AS grid_zar_per_kwh)
FROM tariff_rates
