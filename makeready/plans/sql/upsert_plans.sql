WITH winners AS (
    SELECT * FROM typed_plan_updates
    QUALIFY row_number() OVER (PARTITION BY order_id, stage ORDER BY src_seq DESC) = 1
)
SELECT 'export' AS origin, src_seq AS seq, * EXCLUDE (src_seq)
FROM prepare_plans ANTI JOIN winners USING (order_id, stage)
UNION ALL
SELECT 'update', * EXCLUDE (changed_at, is_void) FROM winners WHERE NOT is_void
