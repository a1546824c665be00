-- uses: billed_half_hours
SELECT portfolio_id, billing_month, meter_id, site,
       coalesce(sum(consumption_kwh), 0) AS consumption_kwh, coalesce(sum(allocated_kwh), 0) AS allocated_kwh,
       coalesce(sum(residual_kwh), 0) AS residual_kwh, coalesce(sum(charge_zar), 0) AS wheeling_zar,
       round_even(round(wheeling_zar * 1e6) / 1e4, 0) / 100 AS invoice_zar
FROM billed_half_hours
GROUP BY portfolio_id, billing_month, meter_id, site
