WITH tested AS (
    SELECT src_seq, unnest([
        CASE WHEN minutes < 0 THEN 'ends_before_start' END,
        CASE WHEN minutes > 1440 THEN 'over_24_hours' END,
        CASE WHEN abs(spent_h::DECIMAL(28, 6) * 60 - minutes) > 1 THEN 'hours_off_clock' END,
        CASE WHEN abs(spent_h::DECIMAL(19, 6) * hourly_cost - total_cost) > 0.01
             THEN 'cost_mismatch' END,
        CASE WHEN entry_type = 'Produção' AND produced_qty <= 0 THEN 'run_without_output' END
    ]) AS fault, order_id, machine_id
    FROM (SELECT *, date_diff('minute', start_ts, end_ts) AS minutes FROM prepare_entries)
)
SELECT * FROM tested WHERE fault IS NOT NULL
