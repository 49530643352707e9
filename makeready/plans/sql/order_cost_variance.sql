WITH logged AS (
    SELECT order_id, stage, sum(total_cost) AS cost,
           sum(total_cost) FILTER (entry_type = 'Ocioso') AS idle
    FROM prepare_entries SEMI JOIN prepare_plans USING (order_id) GROUP BY ALL
), planned AS (
    SELECT order_id, stage, sum(budgeted_cost) AS budget
    FROM prepare_plans SEMI JOIN prepare_entries USING (order_id) GROUP BY ALL
), stages AS (
    SELECT *, coalesce(cost, 0) - coalesce(budget, 0) AS excess
    FROM logged FULL JOIN planned USING (order_id, stage)
)
SELECT order_id, coalesce(sum(budget), 0)::DOUBLE AS budgeted_cost,
       coalesce(sum(cost), 0)::DOUBLE AS logged_cost, coalesce(sum(idle), 0)::DOUBLE AS idle_cost,
       sum(excess)::DOUBLE AS variance_cost,
       variance_cost / nullif(budgeted_cost, 0) AS variance_ratio,
       first(stage ORDER BY excess DESC, stage) FILTER (excess > 0 AND stage IS NOT NULL)
           AS worst_stage
FROM stages
GROUP BY order_id
