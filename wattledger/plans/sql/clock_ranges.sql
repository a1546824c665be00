-- uses: bucket_texts
WITH found AS (
    SELECT tariff_id, tou, regexp_extract_all(coalesce(period_text, ''), '\d{1,2}:\d\d\s*-\s*\d{1,2}:\d\d') AS ranges
    FROM bucket_texts
    WHERE tou != 'note'
), listed AS (
    SELECT tariff_id, tou, generate_subscripts(ranges, 1) AS window_no,
           regexp_extract_all(unnest(ranges), '\d+')::INTEGER[] AS parts
    FROM found
    UNION ALL
    SELECT tariff_id, tou, 0, NULL FROM found WHERE len(ranges) = 0
)
SELECT tariff_id, tou, window_no::INTEGER AS window_no, parts[1] * 60 + parts[2] AS start_min,
       parts[3] * 60 + parts[4] AS end_min, window_no = 0 AS is_catch_all,
       parts[1] > 23 OR parts[2] > 59 OR parts[3] > 23 OR parts[4] > 59 AS bad_clock
FROM listed
