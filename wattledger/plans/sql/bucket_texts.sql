SELECT tariff_id, tou, period_text FROM tariff_periods
