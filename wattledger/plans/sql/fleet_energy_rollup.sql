-- uses: monthly_summary
SELECT CASE WHEN tou IS NOT NULL THEN 'bucket' WHEN tariff_id IS NOT NULL THEN 'tariff'
            WHEN billing_month IS NOT NULL THEN 'month' ELSE 'fleet' END AS grain,
       billing_month, tariff_id, tou, count(DISTINCT meter_id) AS meters,
       coalesce(sum(consumption_kwh), 0) AS consumption_kwh, coalesce(sum(allocated_kwh), 0) AS allocated_kwh,
       coalesce(sum(residual_kwh), 0) AS residual_kwh, coalesce(sum(wheeling_zar), 0) AS wheeling_zar
FROM monthly_summary
JOIN portfolios USING (portfolio_id, billing_month)
GROUP BY ROLLUP (billing_month, tariff_id, tou)
HAVING count(*) > 0
