-- uses: screened_readings
SELECT * FROM screened_readings WHERE actual_kwh IS NOT NULL AND NOT in_run
