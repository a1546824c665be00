-- uses: repaired_readings
SELECT billing_month, meter_id, interval_end, kwh, flag FROM repaired_readings
