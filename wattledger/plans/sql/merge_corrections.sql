-- uses: winning_lines
SELECT feed, meter_id, interval_end, billing_month, kwh, line_id, received_at FROM winning_lines
