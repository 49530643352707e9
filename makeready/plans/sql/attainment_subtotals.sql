SELECT grouping(month_start, machine, shift)::INT AS rolled_up, month_start, machine, shift,
       count(DISTINCT order_id) AS order_count, sum(d.earned_h)::DOUBLE AS earned_h,
       sum(d.target_h)::DOUBLE AS target_h, sum(setup_h + run_h)::DOUBLE AS actual_h,
       sum(d.earned_h)::DOUBLE / nullif(sum(d.target_h), 0) AS attainment,
       sum(d.earned_h)::DOUBLE / nullif(actual_h, 0) AS efficiency
FROM summable_detail d
GROUP BY CUBE (month_start, machine, shift)
HAVING count(*) > 0
