SELECT machine_id, src_seq, order_id, entry_type, employee, end_ts,
       max(end_ts) FILTER (entry_type = 'Produção') OVER (PARTITION BY machine_id) AS last_run_end,
       count(*) OVER (PARTITION BY machine_id) AS entries
FROM dated_entries
QUALIFY row_number() OVER (PARTITION BY machine_id ORDER BY end_ts DESC, src_seq DESC) = 1
