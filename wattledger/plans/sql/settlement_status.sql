-- uses: settled_portfolios, portfolio_violations, silent_meters, allocation_invariants
SELECT portfolio_id, billing_month, arg_min(status, place) AS status, arg_min(problems, place) AS problems
FROM (
    SELECT portfolio_id, billing_month, 1 AS place, 'invalid_config' AS status, count(*) AS problems
    FROM portfolio_violations GROUP BY ALL
    UNION ALL
    SELECT portfolio_id, billing_month, 2, 'missing_meter', count(*) FROM silent_meters GROUP BY ALL
    UNION ALL
    SELECT portfolio_id, billing_month, 3, 'failed_invariant', count(*)
    FROM allocation_invariants WHERE NOT passed GROUP BY ALL
    UNION ALL
    SELECT portfolio_id, billing_month, 4, 'billed', 0 FROM settled_portfolios
)
GROUP BY portfolio_id, billing_month
