SELECT stage, machine, date_trunc('month', business_date)::DATE AS month_start, count(*) AS slices,
       sum(earned_h) AS earned_h, coalesce(sum(target_h), 0) AS target_h,
       sum(setup_h + run_h) AS actual_h
FROM allocated_slices
WHERE cap_percent = 110 AND stage <> 0
GROUP BY ALL
