-- uses: scan_uploads
WITH walls AS (
    SELECT *, CASE
        WHEN label_layout = 'day_first' AND regexp_full_match(label_text, '\d\d?/\d\d?/\d{4} ([01]?\d|2[0-3]):[0-5]\d')
            THEN try_strptime(label_text, '%d/%m/%Y %H:%M')
        WHEN label_layout = 'year_first' AND regexp_full_match(label_text, '\d{4}-\d\d?-\d\d? ([01]?\d|2[0-3]):[0-5]\d')
            THEN try_strptime(label_text, '%Y-%m-%d %H:%M')
        WHEN label_layout = 'iso' AND regexp_full_match(
                label_text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?')
            THEN try_strptime(label_text[:19], '%Y-%m-%dT%H:%M:%S')
    END AS wall,
    CASE WHEN len(label_text) > 19 THEN if(label_text[20] = '-', -1, 1)
        * coalesce(try_cast(label_text[21:22] AS INTEGER) * 60 + try_cast(label_text[24:25] AS INTEGER), 0)
    END AS offset_minutes,
    timezone(zone_name, wall) AS zoned
    FROM scan_uploads
    JOIN provider_contracts USING (provider)
)
SELECT upload_id, line_no, provider, meter_id,
       CASE WHEN malformed THEN 'malformed'
            WHEN wall IS NULL THEN 'unreadable_label'
            WHEN offset_minutes IS NULL AND (timezone(zone_name, zoned) != wall
                OR wall IN (timezone(zone_name, zoned - INTERVAL 1 HOUR), timezone(zone_name, zoned + INTERVAL 1 HOUR)))
                THEN 'ambiguous_time'
            WHEN meter_column IS NOT NULL AND coalesce(trim(meter_id, ' '), '') = '' THEN 'no_meter'
            ELSE 'ok' END AS outcome,
       if(outcome = 'ok', coalesce(wall - to_minutes(offset_minutes), timezone('UTC', zoned))
           + to_minutes(if(convention = 'beginning', interval_minutes, 0)), NULL) AS interval_end,
       if(outcome = 'ok', if(unit = 'kw', reading * interval_minutes / 60, reading), NULL) AS kwh
FROM walls
