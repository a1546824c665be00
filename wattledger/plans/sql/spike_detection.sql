-- uses: trusted_site_readings
WITH centred AS (
    SELECT *, median(kwh) OVER peers AS median_kwh
    FROM trusted_site_readings
    WINDOW peers AS (PARTITION BY billing_month, meter_id, slot_min, workday)
    QUALIFY count(*) OVER peers >= 6
), spikes AS (
    SELECT *, median(abs(kwh - median_kwh)) OVER (PARTITION BY billing_month, meter_id, slot_min, workday) AS mad_kwh
    FROM centred
    QUALIFY abs(kwh - median_kwh) - greatest(8 * mad_kwh, 0.75 * abs(median_kwh)) > 1e-9
)
SELECT meter_id, interval_end, billing_month, kwh, median_kwh, mad_kwh,
       if(kwh > median_kwh, 'high', 'low') AS direction,
       count(*) OVER (PARTITION BY billing_month, meter_id ORDER BY interval_end
                      RANGE BETWEEN INTERVAL 30 MINUTE PRECEDING AND INTERVAL 30 MINUTE FOLLOWING) = 1 AS isolated
FROM spikes
