SELECT r.machine, r.business_date, r.earned_mtd_h,
       sum(if(day(p.business_date) <= day(r.business_date), p.earned_h, 0))
           FILTER (date_diff('month', p.business_date, r.business_date) = 1) AS prior_month_mtd_h,
       sum(if(day(p.business_date) <= day(r.business_date), p.earned_h, 0))
           FILTER (date_diff('month', p.business_date, r.business_date) = 12) AS prior_year_mtd_h
FROM machine_report r JOIN machine_report p ON r.machine IS NOT DISTINCT FROM p.machine
GROUP BY 1, 2, 3
