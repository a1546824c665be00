-- uses: stream_upload_ingest
WITH spans AS (
    SELECT provider, series_id, kwh, interval_end - to_minutes(interval_minutes) AS begins, interval_end AS ends
    FROM stream_upload_ingest JOIN provider_contracts USING (provider)
), months AS (
    SELECT DISTINCT provider, series_id, date_trunc('month', instant + INTERVAL 2 HOUR)::TIMESTAMP AS first_day
    FROM (SELECT *, unnest([begins, ends - INTERVAL 1 SECOND]) AS instant FROM spans)
), grid AS (
    SELECT provider, series_id, strftime(first_day, '%Y-%m') AS billing_month,
           unnest(range(first_day, first_day + INTERVAL 1 MONTH, INTERVAL 30 MINUTE)) - INTERVAL 2 HOUR AS opens
    FROM months
), shares AS (
    SELECT g.*, kwh, epoch(ends) - epoch(begins) AS seconds,
           epoch(least(ends, opens + INTERVAL 30 MINUTE)) - epoch(greatest(begins, opens)) AS overlap
    FROM grid g
    LEFT JOIN spans s ON s.provider = g.provider AND s.series_id = g.series_id
        AND begins < opens + INTERVAL 30 MINUTE AND ends > opens
), summed AS (
    SELECT provider, series_id, opens, billing_month, sum(kwh * overlap / seconds) AS energy,
           coalesce(sum(overlap) FILTER (kwh IS NOT NULL), 0)::BIGINT AS covered_seconds
    FROM shares
    GROUP BY ALL
)
SELECT provider, series_id, opens + INTERVAL 30 MINUTE AS interval_end, billing_month,
       energy * 1800 / least(covered_seconds, 1800) AS kwh,
       CASE WHEN covered_seconds >= 1800 THEN 'actual' WHEN covered_seconds > 0 THEN 'estimated'
           ELSE 'missing' END AS flag,
       covered_seconds
FROM summed
