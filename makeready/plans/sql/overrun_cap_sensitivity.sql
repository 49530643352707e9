WITH monthly AS (
    SELECT cap_percent, machine, date_trunc('month', business_date)::DATE AS month_start,
           sum(earned_h::DECIMAL(28, 3)) AS earned,
           count(DISTINCT order_id) FILTER (
               order_planned_qty > 0 AND 100 * order_produced_qty > cap_percent * order_planned_qty
           ) AS capped_orders
    FROM allocated_slices WHERE stage = 201 GROUP BY ALL
)
SELECT cap_percent, machine, month_start, earned::DOUBLE AS earned_h,
       (earned - max(earned) FILTER (cap_percent = 110)
                 OVER (PARTITION BY machine, month_start))::DOUBLE AS change_h,
       capped_orders
FROM monthly
