-- uses: half_hour_grid, stored_rates, tariff_windows, sound_tariffs
SELECT d.tariff_id, interval_end, billing_month, r.tou, rate_zar_per_kwh
FROM (FROM tariff_windows SEMI JOIN sound_tariffs USING (tariff_id) WHERE is_catch_all) d
JOIN half_hour_grid g ON true
LEFT JOIN tariff_windows w
    ON w.tariff_id = d.tariff_id AND if(g.workday, g.start_minute, -1) BETWEEN w.start_min AND w.end_min - 1
JOIN stored_rates r ON r.tariff_id = d.tariff_id AND r.tou = coalesce(w.tou, d.tou)
