WITH logged AS (
    SELECT order_id, stage, count(*) AS n,
           coalesce(sum(spent_h) FILTER (entry_type IN ('Acerto', 'Produção')), 0) AS h
    FROM prepare_entries GROUP BY ALL
), recorded AS (
    SELECT order_id, stage, count(*) AS n,
           coalesce(sum(effective_setup_h), 0) + coalesce(sum(effective_run_h), 0) AS h
    FROM prepare_plans WHERE stage IS NOT NULL GROUP BY ALL
)
SELECT order_id, stage, coalesce(l.n, 0) AS entries, coalesce(r.n, 0) AS plan_rows,
       l.h::DOUBLE AS logged_h, r.h::DOUBLE AS recorded_h,
       CASE WHEN r.n IS NULL THEN 'log_only' WHEN l.n IS NULL THEN 'plan_only'
            WHEN abs(l.h - r.h) <= 0.1 THEN 'agree' ELSE 'differ' END AS verdict
FROM logged l FULL JOIN recorded r USING (order_id, stage)
