WITH planned AS (
    SELECT order_id, count(*) AS plan_rows,
           (coalesce(max(plan_setup_h), 0) + coalesce(max(plan_run_h), 0))::DOUBLE AS used_plan_h,
           (coalesce(sum(plan_setup_h), 0) + coalesce(sum(plan_run_h), 0))::DOUBLE AS summed_plan_h
    FROM completed_plans WHERE stage = 201 GROUP BY order_id HAVING count(*) > 1
)
SELECT p.*, coalesce(sum(setup_h + run_h), 0) AS counted_h, counted_h / plan_rows AS logged_h
FROM planned p LEFT JOIN press_slices USING (order_id)
GROUP BY 1, 2, 3, 4
