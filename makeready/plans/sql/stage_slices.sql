-- The slices of every stage, from all pairs of an entry and a completed plan row.
SELECT order_id, stage, employee, end_ts::DATE AS calc_date,
       first(machine ORDER BY e.src_seq) FILTER (machine IS NOT NULL) AS machine,
       max(start_ts) AS start_ts, max(end_ts) AS end_ts,
       max(plan_setup_h)::DOUBLE AS plan_setup_h, max(plan_run_h)::DOUBLE AS plan_run_h,
       max(order_planned_qty) AS order_planned_qty, max(produced_qty) AS produced_qty,
       coalesce(sum(spent_h) FILTER (entry_type = 'Acerto'), 0) AS setup_h,
       coalesce(sum(spent_h) FILTER (entry_type = 'Produção'), 0) AS run_h
FROM prepare_entries e JOIN completed_plans USING (order_id, stage)
WHERE employee IS NOT NULL AND end_ts IS NOT NULL AND entry_type IS DISTINCT FROM 'Ocioso'
GROUP BY 1, 2, 3, 4
