-- Each delivered log update once, typed and filtered as the log is.
WITH time_entries AS (
    SELECT DISTINCT update_seq AS src_seq, * EXCLUDE (update_seq, changed_at, is_void)
    FROM entry_updates
)
SELECT DISTINCT u.changed_at, u.is_void, e.* EXCLUDE (order_planned_qty)
FROM ${prepare_entries} e JOIN entry_updates u ON u.update_seq = e.src_seq
