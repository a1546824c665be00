-- The portfolios table with unknown numbers as null and instants in UTC.
SELECT portfolio_id, billing_month, tariff_id, generator_name, generator_meter,
       if(isfinite(capacity_mw), capacity_mw, NULL) AS capacity_mw,
       make_timestamp(epoch_us(invoiced_at)) AS invoiced_at,
       if(isfinite(buy_zar_per_kwh), buy_zar_per_kwh, NULL) AS buy,
       if(isfinite(sell_zar_per_kwh), sell_zar_per_kwh, NULL) AS sell,
       if(isfinite(levy_zar_per_kwh), levy_zar_per_kwh, NULL) AS levy,
       regexp_full_match(billing_month, '[0-9]{4}-(0[1-9]|1[0-2])') AS well_formed
FROM portfolios
