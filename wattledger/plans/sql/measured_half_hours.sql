-- uses: billed_half_hours, canonical_readings
SELECT b.*, c.kwh IS NOT NULL AS measured
FROM billed_half_hours b
JOIN canonical_readings c USING (meter_id, interval_end)
