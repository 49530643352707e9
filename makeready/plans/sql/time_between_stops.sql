WITH events AS (
    SELECT *, sum(if(entry_type = 'Produção', spent_h, 0))
                  OVER (PARTITION BY machine_id ORDER BY end_ts, src_seq) AS run_so_far
    FROM dated_entries WHERE spent_h > 0 AND entry_type IN ('Ocioso', 'Produção')
), stopped AS (
    SELECT *, (run_so_far - lag(run_so_far)
                  OVER (PARTITION BY machine_id ORDER BY end_ts, src_seq))::DOUBLE AS between_h
    FROM events WHERE entry_type = 'Ocioso'
)
SELECT machine_id, count(*) AS stops, avg(spent_h::DOUBLE) AS mean_stop_h,
       avg(between_h) AS mean_between_h, median(between_h) AS median_between_h,
       max(between_h) AS longest_between_h
FROM stopped
GROUP BY machine_id
