WITH gaps AS (
    SELECT *, date_diff('minute', max(end_ts) OVER (
        PARTITION BY employee ORDER BY start_ts, src_seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), start_ts) AS gap
    FROM prepare_entries WHERE employee IS NOT NULL AND end_ts >= start_ts
), numbered AS (
    SELECT *, count(*) FILTER (gap > 240) OVER (PARTITION BY employee ORDER BY start_ts) AS spell
    FROM gaps
)
SELECT employee, min(start_ts) AS session_start, max(end_ts) AS session_end, count(*) AS entries,
       count(DISTINCT machine_id) AS machines,
       list_unique(flatten(list(range(start_ts, end_ts, INTERVAL 1 MINUTE))))::BIGINT AS busy_min,
       date_diff('minute', lag(max(end_ts)) OVER (PARTITION BY employee ORDER BY spell),
                 session_start) AS rest_min
FROM numbered
GROUP BY employee, spell
