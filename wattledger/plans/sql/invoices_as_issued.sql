SELECT portfolio_id, billing_month, meter_id[strpos(meter_id, '/') + 1:] AS meter_id, invoiced_at, allocated_kwh,
       excluded_intervals, invoice_zar
FROM {{site_month_details:
    settled_portfolios = invoiced_portfolios, settled_sites = invoiced_sites, settled_lines = invoiced_lines}}
