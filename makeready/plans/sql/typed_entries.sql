-- Every log row typed, whether or not its keys are valid.
WITH cleaned AS (
    SELECT src_seq, if(list_contains(markers, COLUMNS(e.* EXCLUDE (src_seq))), NULL,
                       COLUMNS(e.* EXCLUDE (src_seq))) AS "\0"
    FROM time_entries e JOIN missing_markers ON true
)
SELECT * REPLACE (
    coalesce(try_cast(regexp_extract(right(stage, 3), '^ *[-+]?\d+ *$') AS BIGINT), 0) AS stage,
    try_cast(try_cast(replace(regexp_extract(replace(planned_qty, '.', ''), '^ *[-+]?\d*(,0*)? *$'),
                              ',', '.') AS DECIMAL(38, 0)) AS BIGINT) AS planned_qty,
    try_strptime(regexp_extract(start_ts, '^\d\d?/\d\d?/\d{4}-([01]?\d|2[0-3]):\d\d?$'),
                 '%d/%m/%Y-%H:%M') AS start_ts,
    try_strptime(regexp_extract(end_ts, '^\d\d?/\d\d?/\d{4}-([01]?\d|2[0-3]):\d\d?$'),
                 '%d/%m/%Y-%H:%M') AS end_ts,
    try_cast(replace(regexp_extract(spent_h, '^ *[-+]?[\d.,]+ *$'), ',', '.')
             AS DECIMAL(18, 6)) AS spent_h,
    try_cast(regexp_extract(replace(produced_qty, '.', ''), '^ *[-+]?\d+ *$')
             AS BIGINT) AS produced_qty,
    try_cast(regexp_extract(replace(avg_output, '.', ''), '^ *[-+]?\d+ *$')
             AS BIGINT) AS avg_output,
    try_cast(replace(regexp_extract(hourly_cost, '^ *[-+]?[\d.,]+ *$'), ',', '.')
             AS DECIMAL(18, 6)) AS hourly_cost,
    try_cast(translate(regexp_extract(total_cost, '^ *[-+]?[\d.,]+ *$'), ',.', '.')
             AS DECIMAL(18, 6)) AS total_cost)
FROM cleaned
