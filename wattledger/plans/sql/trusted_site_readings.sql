-- uses: configured_meters, trusted_readings
SELECT * FROM trusted_readings SEMI JOIN (FROM configured_meters WHERE is_site) USING (billing_month, meter_id)
