-- uses: settled_sites, stored_rates, billed_portfolios, billed_half_hours
WITH buckets AS (
    SELECT portfolio_id, billing_month, meter_id, tou, count(*) - count(consumption_kwh) AS excluded,
           coalesce(sum(consumption_kwh), 0) AS consumption_kwh, coalesce(sum(allocated_kwh), 0) AS allocated_kwh,
           coalesce(sum(residual_kwh), 0) AS residual_kwh
    FROM billed_half_hours
    GROUP BY portfolio_id, billing_month, meter_id, tou
)
SELECT portfolio_id, billing_month, meter_id, tou,
       row_number() OVER (PARTITION BY portfolio_id, billing_month ORDER BY site_ord, tou_ord, tou) AS line_no,
       site, consumption_kwh, allocated_kwh, residual_kwh, coalesce(excluded, 0) AS excluded_intervals,
       rate_zar_per_kwh, allocated_kwh * rate_zar_per_kwh AS wheeling_zar
FROM billed_portfolios
JOIN settled_sites USING (portfolio_id)
JOIN stored_rates USING (tariff_id)
LEFT JOIN buckets USING (portfolio_id, billing_month, meter_id, tou)
