WITH days AS (
    SELECT machine, shift, month_start,
           unnest(generate_series(month_start, last_day(month_start), INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT DISTINCT machine, shift, month_start FROM summable_detail)
)
SELECT day AS business_date, d.machine, d.shift,
       coalesce(r.earned_h, 0) AS earned_h,
       coalesce(last_value(r.earned_mtd_h IGNORE NULLS) OVER so_far, 0) AS earned_mtd_h,
       coalesce(r.target_h, 0) AS target_h,
       coalesce(last_value(r.target_mtd_h IGNORE NULLS) OVER so_far, 0) AS target_mtd_h,
       r.shift IS NOT NULL AS worked
FROM days d LEFT JOIN shift_report_refresh r
  ON r.business_date = day AND r.shift = d.shift AND r.machine IS NOT DISTINCT FROM d.machine
WINDOW so_far AS (PARTITION BY d.machine, d.shift, month_start ORDER BY day)
