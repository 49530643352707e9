SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY src_seq) AS record_no,
       f[1] AS order_id, f[2] AS stage, f[3] AS stage_type, f[4] AS description,
       f[5] AS order_type, f[6] AS machine_code, f[7] AS unit_cost, f[8] AS plan_setup_h,
       f[9] AS pass_count, f[10] AS plan_run_h, f[11] AS effective_setup_h,
       f[12] AS effective_run_h, f[13] AS unit, f[14] AS total_cost, f[15] AS impressions,
       f[16] AS scheduled_h, f[17] AS die_no, f[18] AS scheduled_machine_id, f[19] AS status,
       f[20] AS sequence_no, f[21] AS percent_done, f[22] AS printed_qty, f[23] AS start_date,
       f[24] AS calc_start_date, f[25] AS calc_end_date, f[26] AS finish_date,
       f[27] AS stop_code, f[28] AS budgeted_cost
FROM export_fields
WHERE source = 'plan_tsv_lines' AND len(f) <= width
