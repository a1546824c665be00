SELECT * FROM {{site_month_details: settlement_rules = first_arrival_rules}}
