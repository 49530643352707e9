WITH gains AS (
    SELECT src_seq,
           max(produced_qty) OVER (PARTITION BY order_id, employee, end_ts::DATE ORDER BY src_seq)
           - coalesce(max(produced_qty) OVER (
               PARTITION BY order_id, employee, end_ts::DATE ORDER BY src_seq
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS gain
    FROM dated_entries
    WHERE stage = 201 AND employee IS NOT NULL AND entry_type IS DISTINCT FROM 'Ocioso'
), progress AS (
    SELECT order_id, src_seq, max(planned_qty) OVER so_far AS planned_qty,
           (sum(gain) OVER so_far)::BIGINT AS output_qty
    FROM prepare_entries LEFT JOIN gains USING (src_seq)
    WINDOW so_far AS (PARTITION BY order_id ORDER BY src_seq)
)
SELECT * FROM progress
WHERE planned_qty > 0 AND 10 * output_qty > 11 * planned_qty
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY src_seq) = 1
