-- uses: classified_lines, winning_lines, duplicate_audit, ingest_power_feed, ingest_generation_feed
WITH totals AS (
    SELECT feed,
           (SELECT count(*) FROM classified_lines l WHERE l.feed = f.feed) AS lines,
           (SELECT count(*) FROM classified_lines l WHERE l.feed = f.feed
               AND reason = 'unreadable_label') AS unreadable,
           (SELECT count(*) FROM classified_lines l WHERE l.feed = f.feed AND reason = 'outside_months') AS outside,
           (SELECT count(*) FROM duplicate_audit d WHERE d.feed = f.feed) AS repeated,
           (SELECT count(*) FROM duplicate_audit d WHERE d.feed = f.feed AND kind = 'exact') AS exact
    FROM (VALUES ('energy'), ('power'), ('generation')) f(feed)
), plants AS (
    SELECT billing_month, meter_id, count(*) FILTER (flag = 'suspect') AS n FROM ingest_generation_feed GROUP BY ALL
)
SELECT feed, billing_month, meter_id AS subject, 'duplicates' AS check_name, 'warning' AS severity,
       interval_end AS span_start, interval_end AS span_end, copies AS n
FROM duplicate_audit
JOIN winning_lines USING (feed, meter_id, interval_end)
WHERE kind = 'conflict'
UNION ALL SELECT feed, NULL, feed, 'feed_read', 'info', NULL, NULL, lines FROM totals
UNION ALL SELECT feed, NULL, feed, 'unparseable_timestamp', 'warning', NULL, NULL, unreadable FROM totals
WHERE unreadable > 0
UNION ALL SELECT feed, NULL, feed, 'window', 'info', NULL, NULL, outside FROM totals WHERE outside > 0
UNION ALL SELECT feed, NULL, feed, 'duplicates', 'info', NULL, NULL, exact FROM totals WHERE exact > 0 OR repeated = 0
UNION ALL SELECT 'generation', billing_month, meter_id, 'contract_override', 'warning', NULL, NULL, NULL FROM plants
UNION ALL
SELECT 'generation', billing_month, meter_id, 'physical_bounds', if(n > 0, 'warning', 'info'), NULL, NULL, n FROM plants
UNION ALL
SELECT 'power', billing_month, meter_id, 'partial_pair', 'warning', interval_end, interval_end, 1
FROM ingest_power_feed
WHERE flag = 'estimated'
