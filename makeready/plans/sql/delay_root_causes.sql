WITH RECURSIVE due AS (
    SELECT order_id, stage, max(calc_end_date) AS due_date FROM prepare_plans GROUP BY ALL
), jobs AS (
    SELECT order_id, stage, first(machine_id ORDER BY src_seq) AS machine_id, max(end_ts) AS ended,
           ended::DATE > max(due_date) AS is_late,
           row_number() OVER (ORDER BY min(start_ts), order_id, stage) AS id
    FROM prepare_entries LEFT JOIN due USING (order_id, stage)
    WHERE start_ts IS NOT NULL AND end_ts IS NOT NULL GROUP BY order_id, stage
), late AS (
    SELECT *, lag(id) OVER (PARTITION BY machine_id ORDER BY id) AS on_machine,
           lag(id) OVER (PARTITION BY order_id ORDER BY id) AS in_order
    FROM jobs QUALIFY is_late
), causes AS (
    SELECT j.id, j.order_id, j.stage, if(o.id IS NULL OR m.ended > o.ended, m.id, o.id) AS cause
    FROM late j LEFT JOIN late m ON m.id = j.on_machine LEFT JOIN late o ON o.id = j.in_order
), chains AS (
    SELECT id, order_id, stage, order_id AS root_order_id, stage AS root_stage,
           0::BIGINT AS chain_length
    FROM causes WHERE cause IS NULL
    UNION ALL
    SELECT j.id, j.order_id, j.stage, root_order_id, root_stage, chain_length + 1
    FROM chains c JOIN causes j ON j.cause = c.id
)
SELECT * EXCLUDE (id) FROM chains
