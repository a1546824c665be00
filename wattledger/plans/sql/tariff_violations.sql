-- uses: bucket_texts, clock_ranges
SELECT tariff_id, if(bad_clock, 'bad_clock', 'empty_window') AS rule, tou, window_no, NULL::BIGINT AS catch_alls
FROM clock_ranges
WHERE bad_clock OR start_min >= end_min
UNION ALL
SELECT tariff_id, 'overlap', tou, window_no, NULL
FROM clock_ranges
WHERE NOT bad_clock AND start_min < end_min
QUALIFY start_min < lag(end_min) OVER (PARTITION BY tariff_id ORDER BY start_min, end_min, tou, window_no)
UNION ALL
SELECT tariff_id, 'catch_all_count', NULL, NULL, count(*) FILTER (is_catch_all)
FROM bucket_texts
LEFT JOIN clock_ranges USING (tariff_id, tou)
GROUP BY tariff_id
HAVING count(*) FILTER (is_catch_all) != 1
