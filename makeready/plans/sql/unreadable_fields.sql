WITH raw_values AS (
    SELECT 'time_entries' AS source, *
    FROM (UNPIVOT (SELECT * EXCLUDE (avg_output) FROM time_entries) ON COLUMNS(* EXCLUDE (src_seq)))
    UNION ALL
    SELECT 'production_plans', * FROM (UNPIVOT production_plans ON COLUMNS(* EXCLUDE (src_seq)))
), read_values AS (
    SELECT 'time_entries' AS source, *
    FROM (UNPIVOT (SELECT * EXCLUDE (stage) FROM typed_entries)
          ON COLUMNS(* EXCLUDE (src_seq))::VARCHAR)
    UNION ALL
    SELECT 'time_entries', src_seq, 'stage', stage
    FROM time_entries WHERE regexp_full_match(right(stage, 3), ' *[-+]?\d+ *')
    UNION ALL
    SELECT 'production_plans', *
    FROM (UNPIVOT (SELECT * FROM typed_plans) ON COLUMNS(* EXCLUDE (src_seq))::VARCHAR)
)
SELECT source, src_seq, name AS field, value AS raw_value,
       NOT (regexp_matches(name, '_(ts|date)$') OR (source = 'time_entries' AND name = 'stage'))
           AS stops_strict_run
FROM raw_values ANTI JOIN read_values USING (source, src_seq, name)
JOIN missing_markers ON NOT list_contains(markers, value)
