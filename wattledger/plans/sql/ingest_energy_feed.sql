-- uses: feed_half_hours
SELECT * EXCLUDE (feed) FROM feed_half_hours WHERE feed = 'energy'
