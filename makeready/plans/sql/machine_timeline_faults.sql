WITH timeline AS (
    SELECT *, max(end_ts) OVER (PARTITION BY machine_id ORDER BY start_ts, end_ts, src_seq
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered_until
    FROM prepare_entries WHERE end_ts > start_ts
)
SELECT src_seq, machine_id, if(start_ts < covered_until, 'overlap', 'gap') AS fault,
       start_ts, covered_until,
       abs(date_diff('minute', start_ts, least(end_ts, covered_until))) AS fault_min
FROM timeline
WHERE start_ts < covered_until OR start_ts > covered_until + INTERVAL 30 MINUTES
