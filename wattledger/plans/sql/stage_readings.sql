-- uses: settled_lines
SELECT feed, line_id, meter_id, billing_month, interval_end, kwh, file_name, received_at FROM settled_lines
