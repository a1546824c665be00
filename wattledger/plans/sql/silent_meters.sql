-- uses: configured_meters, canonical_readings
SELECT * FROM configured_meters ANTI JOIN canonical_readings USING (billing_month, meter_id)
