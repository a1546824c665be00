-- uses: half_hour_grid, meter_reconciliation, completeness, value_runs, gap_decisions
SELECT billing_month, meter_id AS subject, 'completeness' AS check_name, severity, span_start, span_end,
       expected - measured AS n
FROM completeness
JOIN (
    SELECT billing_month, min(interval_end) AS span_start, max(interval_end) AS span_end
    FROM half_hour_grid GROUP BY ALL
) USING (billing_month)
UNION ALL
SELECT billing_month, meter_id, 'month_boundary', if(first_present AND last_present, 'info', 'warning'), NULL, NULL,
       2 - first_present::BIGINT - last_present::BIGINT
FROM completeness
UNION ALL
SELECT billing_month, meter_id, kind, 'warning', span_start, span_end, intervals FROM value_runs
UNION ALL
SELECT billing_month, meter_id, 'value_runs', 'info', NULL, NULL, NULL
FROM completeness ANTI JOIN value_runs USING (billing_month, meter_id)
UNION ALL
SELECT billing_month, meter_id, 'gap', if(decision = 'refused', 'error', 'warning'), span_start, span_end, intervals
FROM gap_decisions
UNION ALL
SELECT billing_month, meter_id, 'gaps', 'info', NULL, NULL, NULL
FROM completeness ANTI JOIN gap_decisions USING (billing_month, meter_id)
UNION ALL
SELECT billing_month, meter_id, 'unconfigured_meter', 'warning', NULL, NULL, NULL
FROM meter_reconciliation
WHERE status = 'unconfigured'
