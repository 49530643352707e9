WITH states AS (
    SELECT order_id, stage, NULL AS seq, NULL AS changed_at,
           last(status ORDER BY src_seq) AS status, false AS voided
    FROM prepare_plans WHERE stage IS NOT NULL GROUP BY order_id, stage
    UNION ALL
    SELECT order_id, stage, src_seq, changed_at, if(is_void, NULL, status), is_void
    FROM typed_plan_updates
), starts AS (
    SELECT * FROM states
    WINDOW job AS (PARTITION BY order_id, stage ORDER BY seq NULLS FIRST)
    QUALIFY lag(voided) OVER job IS DISTINCT FROM voided
         OR lag(status) OVER job IS DISTINCT FROM status
)
SELECT order_id, stage, row_number() OVER job AS version_no, status, voided,
       changed_at AS valid_from, lead(changed_at) OVER job AS valid_to,
       lead(voided) OVER job IS NULL AS is_current
FROM starts
WINDOW job AS (PARTITION BY order_id, stage ORDER BY seq NULLS FIRST)
