-- uses: settlement_rules, settled_lines
SELECT l.*
FROM settled_lines l, settlement_rules
QUALIFY row_number() OVER (PARTITION BY feed, meter_id, interval_end ORDER BY received_at, line_id)
    = if(last_arrival_wins, count(*) OVER (PARTITION BY feed, meter_id, interval_end), 1)
