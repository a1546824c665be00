SELECT * FROM {{site_month_details: settlement_rules = documented_label_rules}}
