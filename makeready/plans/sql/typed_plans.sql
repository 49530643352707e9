-- Every plan row typed, whether or not its order id is valid.
WITH cleaned AS (
    SELECT src_seq, if(list_contains(markers, COLUMNS(p.* EXCLUDE (src_seq))), NULL,
                       COLUMNS(p.* EXCLUDE (src_seq))) AS "\0"
    FROM production_plans p JOIN missing_markers ON true
), typed AS (
    SELECT src_seq,
           try_cast(regexp_extract(stage, '^ *[-+]?\d+ *$') AS BIGINT) AS stage,
           try_cast(replace(regexp_extract(
               COLUMNS(['plan_setup_h', 'effective_setup_h', 'effective_run_h', 'scheduled_h']),
               '^ *[-+]?[\d.,]+ *$'), ',', '.') AS DECIMAL(18, 6)) AS "\0",
           try_cast(translate(regexp_extract(
               COLUMNS(['unit_cost', 'plan_run_h', 'total_cost', 'printed_qty', 'budgeted_cost']),
               '^ *[-+]?[\d.,]+ *$'), ',.', '.') AS DECIMAL(18, 6)) AS "\0",
           try_strptime(regexp_extract(COLUMNS('.*_date'), '^\d\d?/\d\d?/\d{4}$'),
                        '%d/%m/%Y')::DATE AS "\0"
    FROM cleaned
)
SELECT src_seq, order_id, t.stage, stage_type, description, order_type, machine_code, t.unit_cost,
       t.plan_setup_h, pass_count, t.plan_run_h, t.effective_setup_h, t.effective_run_h, unit,
       t.total_cost, impressions, t.scheduled_h, die_no, scheduled_machine_id, status, sequence_no,
       percent_done, t.printed_qty, t.start_date, t.calc_start_date, t.calc_end_date,
       t.finish_date, stop_code, t.budgeted_cost
FROM cleaned JOIN typed t USING (src_seq)
