SELECT src_seq, CASE
    WHEN order_id IS NULL OR machine_id IS NULL THEN 'missing_key'
    WHEN NOT regexp_full_match(order_id, '\d{6}[A-Za-z]?') THEN 'bad_order_id'
    WHEN entry_type = 'Ocioso' THEN 'idle'
    WHEN stage <> 201 THEN 'other_stage'
    WHEN order_id NOT IN (SELECT order_id FROM completed_plans WHERE stage = 201)
        THEN 'no_completed_plan'
    WHEN employee IS NULL THEN 'no_employee'
    WHEN end_ts IS NULL THEN 'no_end_time'
    WHEN order_id NOT IN (SELECT order_id FROM earned_hours_detail) THEN 'no_output'
    ELSE 'counted' END AS outcome
FROM typed_entries
