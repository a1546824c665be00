SELECT portfolio_id, billing_month, meter_id, intervals, consumption_kwh, allocated_kwh, invoice_zar
FROM {{site_month_details: settlement_rules = daylight_saving_rules}}
