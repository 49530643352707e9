WITH gaps AS (
    SELECT *, date_diff('minute', max(end_ts) OVER (
        PARTITION BY machine_id ORDER BY start_ts, src_seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), start_ts) AS gap
    FROM prepare_entries WHERE entry_type = 'Ocioso' AND end_ts >= start_ts
), numbered AS (
    SELECT *, count(*) FILTER (gap >= 60) OVER (PARTITION BY machine_id ORDER BY start_ts) AS spell
    FROM gaps
)
SELECT machine_id, min(start_ts) AS episode_start, max(end_ts) AS episode_end, count(*) AS stops,
       coalesce(sum(spent_h), 0)::DOUBLE AS idle_h
FROM numbered
GROUP BY machine_id, spell
