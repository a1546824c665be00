-- The lines of all four feeds with the wall time and any offset that their label shows, and their number.
WITH cells AS (
    SELECT 'energy' AS feed, line_id, file_name, received_at, meter_serial AS serial, NULL::BIGINT AS folder,
           reading_timestamp_utc AS label_text, consumption_kwh AS value_text
    FROM energy_feed
    UNION ALL
    SELECT 'power', line_id, file_name, received_at, serial, NULL, reading_date || ' ' || reading_time, kw
    FROM power_feed
    UNION ALL
    SELECT 'generation', line_id, file_name, received_at, NULL, portfolio_id, timestamp_sast, generation_kwh
    FROM generation_feed
    UNION ALL
    SELECT 'register', line_id, file_name, received_at, meter_serial, NULL, reading_timestamp_utc, register_kwh
    FROM register_feed
)
SELECT * REPLACE (make_timestamp(epoch_us(received_at)) AS received_at),
       CASE
           WHEN feed = 'power' AND regexp_full_match(label_text, '\d\d?/\d\d?/\d{4} ([01]?\d|2[0-3]):[0-5]\d')
               THEN try_strptime(label_text, '%d/%m/%Y %H:%M')
           WHEN feed = 'generation' AND regexp_full_match(label_text, '\d{4}-\d\d?-\d\d? ([01]?\d|2[0-3]):[0-5]\d')
               THEN try_strptime(label_text, '%Y-%m-%d %H:%M')
           WHEN feed IN ('energy', 'register') AND regexp_full_match(
                   label_text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?')
               THEN try_strptime(label_text[:19], '%Y-%m-%dT%H:%M:%S')
       END AS wall,
       CASE WHEN feed IN ('energy', 'register') THEN if(label_text[20] = '-', -1, 1)
           * coalesce(try_cast(label_text[21:22] AS INTEGER) * 60 + try_cast(label_text[24:25] AS INTEGER), 0)
       END AS offset_minutes,
       CASE WHEN regexp_full_match(value_text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                 AND isfinite(try_cast(value_text AS DOUBLE)) THEN try_cast(value_text AS DOUBLE)
       END AS reading
FROM cells
