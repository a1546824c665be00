-- uses: measured_half_hours
WITH compared AS (
    SELECT n.portfolio_id, n.billing_month, n.meter_id, o.measured AS was_measured, n.measured AS is_measured,
           o.allocated_kwh AS old_kwh, n.allocated_kwh AS new_kwh, o.charge_zar AS old_zar, n.charge_zar AS new_zar,
           coalesce(abs(n.generation_kwh - o.generation_kwh) > 1e-7,
                    (n.generation_kwh IS NULL) != (o.generation_kwh IS NULL)) AS plant_changed,
           coalesce(abs(n.consumption_kwh - o.consumption_kwh) > 1e-7,
                    (n.consumption_kwh IS NULL) != (o.consumption_kwh IS NULL)) AS site_changed
    FROM measured_half_hours n
    JOIN {{measured_half_hours:
        settled_portfolios = invoiced_portfolios, settled_sites = invoiced_sites, settled_lines = invoiced_lines}} o
        ON o.meter_id = n.portfolio_id || '/' || n.meter_id AND o.interval_end = n.interval_end
)
SELECT portfolio_id, billing_month, meter_id,
       CASE WHEN plant_changed AND site_changed THEN 'plant_and_site'
            WHEN plant_changed THEN 'plant'
            WHEN NOT site_changed THEN 'unchanged'
            WHEN is_measured AND NOT was_measured THEN 'late_reading'
            WHEN was_measured AND NOT is_measured THEN 'withdrawn_reading'
            WHEN is_measured THEN 'corrected_reading'
            ELSE 'moved_estimate' END AS cause,
       count(*) AS intervals, coalesce(sum(old_kwh), 0) AS old_kwh, coalesce(sum(new_kwh), 0) AS new_kwh,
       coalesce(sum(old_zar), 0) AS old_zar, coalesce(sum(new_zar), 0) AS new_zar
FROM compared
GROUP BY 1, 2, 3, 4
