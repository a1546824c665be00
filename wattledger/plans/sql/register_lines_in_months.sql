-- uses: labelled_lines, half_hour_grid
WITH months AS (
    SELECT min(interval_end) - INTERVAL 30 MINUTE AS opens, max(interval_end) AS closes
    FROM half_hour_grid
    GROUP BY billing_month
)
SELECT *
FROM labelled_lines
SEMI JOIN months ON wall - to_minutes(offset_minutes) BETWEEN opens AND closes
WHERE feed = 'register'
