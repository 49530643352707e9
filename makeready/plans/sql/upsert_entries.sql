WITH winners AS (
    SELECT u.* FROM entry_updates u JOIN missing_markers ON NOT list_contains(markers, entry_id)
    QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY update_seq DESC) = 1
)
SELECT 'export' AS origin, src_seq AS seq, * EXCLUDE (src_seq)
FROM time_entries ANTI JOIN winners USING (entry_id)
UNION ALL
SELECT 'update', * EXCLUDE (changed_at, is_void) FROM winners WHERE NOT is_void
