-- uses: repaired_readings
SELECT billing_month, meter_id, min(interval_end) AS span_start, max(interval_end) AS span_end, count(*) AS intervals,
       decision, if(decision = 'refused', if(count(*) > 12, 'too_long', 'no_profile'), NULL) AS refusal,
       sum(kwh) AS filled_kwh
FROM repaired_readings
WHERE decision IS NOT NULL
GROUP BY billing_month, meter_id, stretch, decision
