-- uses: tou_calendar, billed_half_hours
SELECT *, row_number() OVER (PARTITION BY portfolio_id, billing_month, meter_id
       ORDER BY invoice_zar, tariff_id)::INTEGER AS place
FROM (
    SELECT portfolio_id, h.billing_month, meter_id, t.tariff_id,
           round_even(round(coalesce(sum(allocated_kwh * t.rate_zar_per_kwh), 0) * 1e6) / 1e4, 0) / 100 AS invoice_zar,
           t.tariff_id = h.tariff_id AS is_current
    FROM billed_half_hours h
    JOIN tou_calendar t USING (interval_end)
    GROUP BY portfolio_id, h.billing_month, meter_id, t.tariff_id, h.tariff_id
)
