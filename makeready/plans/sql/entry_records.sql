-- The accepted lines of both kinds of log file.
SELECT source, file_name,
       row_number() OVER (PARTITION BY source, file_name ORDER BY src_seq) AS record_no,
       f[1] AS entry_id, f[2] AS order_id, f[3] AS stage, f[4] AS entry_no, f[5] AS machine_id,
       f[6] AS machine, f[7] AS entry_type, f[8] AS employee_id, f[9] AS employee,
       f[10] AS planned_qty, f[11] AS start_ts, f[12] AS end_ts, f[13] AS spent_h,
       f[14] AS produced_qty, f[15] AS avg_output, f[16] AS stop_code, f[17] AS hourly_cost,
       f[18] AS total_cost
FROM export_fields
WHERE source <> 'plan_tsv_lines' AND len(f) <= width
