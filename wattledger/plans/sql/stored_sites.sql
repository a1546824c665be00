SELECT * REPLACE (if(isfinite(allocation_pct), allocation_pct, NULL) AS allocation_pct,
                  if(isfinite(max_demand_kw), max_demand_kw, NULL) AS max_demand_kw)
FROM sites
