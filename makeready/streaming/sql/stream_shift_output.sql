SELECT machine_id,
       time_bucket(INTERVAL 8 HOURS, end_ts, TIMESTAMP '2000-01-01 06:00') AS shift_start,
       count(*) AS entries, coalesce(sum(produced_qty), 0)::BIGINT AS produced_qty,
       coalesce(sum(spent_h) FILTER (entry_type = 'Acerto'), 0)::DOUBLE AS setup_h,
       coalesce(sum(spent_h) FILTER (entry_type = 'Produção'), 0)::DOUBLE AS run_h,
       coalesce(sum(spent_h) FILTER (entry_type = 'Ocioso'), 0)::DOUBLE AS idle_h
FROM (SELECT DISTINCT * EXCLUDE (src_seq) FROM dated_entries)
GROUP BY 1, 2
