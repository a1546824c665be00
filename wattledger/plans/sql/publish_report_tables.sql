-- uses: interval_reconciliation, ranked_findings, monthly_summary, settle_month, generation_account, billed_by_flag
SELECT table_name, coalesce(billing_month, 'none') AS billing_month, count(*) AS row_count,
       coalesce(sum(amount), 0) AS control_total
FROM (
    SELECT 'interval_reconciliation' AS table_name, billing_month, total_kwh AS amount FROM interval_reconciliation
    UNION ALL SELECT 'findings', billing_month, n FROM ranked_findings
    UNION ALL SELECT 'monthly_summary', billing_month, wheeling_zar FROM monthly_summary
    UNION ALL SELECT 'site_totals', billing_month, invoice_zar FROM settle_month
    UNION ALL SELECT 'generation_account', billing_month, generation_kwh FROM generation_account
    UNION ALL SELECT 'billed_by_flag', billing_month, actual_kwh FROM billed_by_flag
    UNION ALL
    SELECT 'feed_contracts', NULL, interval_minutes FROM provider_contracts
    WHERE provider IN ('energy', 'power', 'generation')
)
GROUP BY 1, 2
