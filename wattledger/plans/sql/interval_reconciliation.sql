-- uses: assess_readings
SELECT billing_month, meter_id, count(*) AS intervals,
       count(*) FILTER (flag = 'actual') AS actual, count(*) FILTER (flag = 'interpolated') AS interpolated,
       count(*) FILTER (flag = 'estimated') AS estimated, count(*) FILTER (flag = 'suspect') AS suspect,
       count(*) - count(kwh) AS unbilled_null, coalesce(sum(kwh), 0) AS total_kwh
FROM assess_readings
GROUP BY billing_month, meter_id
