-- uses: half_hour_grid, configured_meters, canonical_readings
-- Configured readings with their stretch: of equal actual values, or of unknown ones.
WITH keyed AS (
    SELECT *, if(flag = 'actual', kwh, NULL) AS actual_kwh
    FROM canonical_readings
    JOIN half_hour_grid USING (billing_month, interval_end)
    SEMI JOIN configured_meters USING (billing_month, meter_id)
), marked AS (
    SELECT *, coalesce(actual_kwh = lag(actual_kwh) OVER series, kwh IS NULL
           AND lag(kwh) OVER series IS NULL) AS goes_on
    FROM keyed
    WINDOW series AS (PARTITION BY billing_month, meter_id ORDER BY interval_end)
), numbered AS (
    SELECT *, sum(if(goes_on, 0, 1)) OVER (PARTITION BY billing_month, meter_id ORDER BY interval_end) AS stretch
    FROM marked
)
SELECT *, count(*) OVER (PARTITION BY billing_month, meter_id, stretch) AS stretch_length,
       kwh IS NOT NULL AND stretch_length >= 6 AS in_run
FROM numbered
