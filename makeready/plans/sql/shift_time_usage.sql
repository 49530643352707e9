WITH minutes AS (
    SELECT machine_id, entry_type,
           unnest(range(start_ts, end_ts, INTERVAL 1 MINUTE)) - INTERVAL 6 HOURS AS since_six
    FROM prepare_entries WHERE end_ts > start_ts
)
SELECT machine_id, since_six::DATE AS shift_date, (hour(since_six) // 8 + 1) || ' Turno' AS shift,
       count(*) FILTER (entry_type = 'Acerto') AS setup_min,
       count(*) FILTER (entry_type = 'Produção') AS run_min,
       count(*) FILTER (entry_type = 'Ocioso') AS idle_min,
       count(*) - setup_min - run_min - idle_min AS other_min,
       count(DISTINCT since_six) AS covered_min
FROM minutes
GROUP BY 1, 2, 3
