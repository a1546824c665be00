-- uses: clock_ranges
SELECT * EXCLUDE (bad_clock) FROM clock_ranges
