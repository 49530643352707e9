WITH planned AS (
    SELECT order_id, count(*) AS plan_rows, first(order_type ORDER BY src_seq) AS order_type
    FROM completed_plans WHERE stage = 201 GROUP BY order_id
), per_order AS (
    SELECT order_type, sum(earned_h)::DOUBLE AS earned,
           sum(setup_h + run_h)::DOUBLE / plan_rows AS actual
    FROM summable_detail JOIN planned USING (order_id) GROUP BY order_id, order_type, plan_rows
)
SELECT order_type, count(*) AS order_count, sum(earned) AS earned_h, sum(actual) AS actual_h,
       quantile_cont(earned / actual, 0.1) AS efficiency_p10,
       quantile_cont(earned / actual, 0.5) AS efficiency_p50,
       quantile_cont(earned / actual, 0.9) AS efficiency_p90
FROM per_order
WHERE actual > 0
GROUP BY order_type
