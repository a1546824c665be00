-- uses: stored_sites
SELECT * REPLACE (if(trim(meter_id, ' ') != '', portfolio_id || '/' || meter_id, NULL) AS meter_id) FROM stored_sites
