-- uses: feed_half_hours
WITH chosen AS (
    SELECT billing_month, meter_id, count(DISTINCT feed)::INTEGER AS feed_count,
           arg_max(feed, list_position(['energy', 'power', 'generation'], feed)) AS feed
    FROM feed_half_hours
    GROUP BY billing_month, meter_id
)
SELECT * FROM feed_half_hours JOIN chosen USING (billing_month, meter_id, feed)
