-- uses: labelled_lines
WITH spans AS (
    SELECT feed, file_name, step, min(instant) AS first_label, max(instant) AS last_label
    FROM (
        SELECT *, wall - to_minutes(coalesce(offset_minutes, 120)) AS instant, if(feed = 'power', 900, 1800) AS step
        FROM labelled_lines
    )
    WHERE feed != 'register' AND epoch(instant) % step = 0
        AND instant BETWEEN received_at - INTERVAL 90 DAY AND received_at
    GROUP BY ALL
), clocks AS (
    SELECT *, (epoch(first_label) + 7200) % 86400 AS opens, (epoch(last_label) + 7200) % 86400 AS closes FROM spans
)
SELECT feed, file_name, first_label, last_label,
       CASE WHEN opens = 0 AND closes = 86400 - step THEN 'beginning' WHEN opens = step AND closes = 0 THEN 'ending'
            ELSE 'unclear' END AS observed,
       observed NOT IN ('unclear', convention) AS against_contract,
       observed NOT IN ('unclear', coalesce(documented_convention, observed)) AS against_documentation
FROM clocks
JOIN provider_contracts ON provider = feed
