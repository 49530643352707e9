WITH sides AS (
    SELECT false AS is_new, * EXCLUDE (src_seq) FROM time_entries
    UNION ALL
    SELECT true, * EXCLUDE (origin, seq) FROM upsert_entries
), cells AS (
    SELECT is_new, field, if(list_contains(markers, entry_id), NULL, entry_id) AS entry_id,
           if(list_contains(markers, value), NULL, value) AS value
    FROM sides UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (is_new, entry_id))))
    JOIN missing_markers ON true
), fields AS (
    SELECT entry_id, field, count(*) FILTER (NOT is_new) AS old_rows,
           count(*) FILTER (is_new) AS new_rows,
           list_sort(list(DISTINCT [value]) FILTER (is_new))
               != list_sort(list(DISTINCT [value]) FILTER (NOT is_new)) AS differs
    FROM cells GROUP BY entry_id, field
), altered AS (
    SELECT DISTINCT entry_id FROM (
        SELECT is_new, if(list_contains(markers, COLUMNS(* EXCLUDE (is_new, markers))), NULL,
                          COLUMNS(* EXCLUDE (is_new, markers))) AS "\0"
        FROM sides JOIN missing_markers ON true)
    GROUP BY entry_id, order_id, stage, entry_no, machine_id, machine, entry_type, employee_id,
             employee, planned_qty, start_ts, end_ts, spent_h, produced_qty, avg_output, stop_code,
             hourly_cost, total_cost
    HAVING sum(if(is_new, 1, -1)) != 0
)
SELECT f.entry_id,
       CASE 0 WHEN old_rows THEN 'added' WHEN new_rows THEN 'removed' ELSE 'changed' END
           AS change_kind,
       old_rows, new_rows,
       CASE WHEN least(old_rows, new_rows) > 0 THEN coalesce(string_agg(field, ',' ORDER BY
           list_position(['order_id', 'stage', 'entry_no', 'machine_id', 'machine', 'entry_type',
                          'employee_id', 'employee', 'planned_qty', 'start_ts', 'end_ts', 'spent_h',
                          'produced_qty', 'avg_output', 'stop_code', 'hourly_cost', 'total_cost'],
                         field)) FILTER (differs), '') END AS changed_fields
FROM fields f SEMI JOIN altered a ON f.entry_id IS NOT DISTINCT FROM a.entry_id
GROUP BY f.entry_id, old_rows, new_rows
