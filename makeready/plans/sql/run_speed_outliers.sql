WITH centred AS (
    SELECT *, median(speed) OVER (PARTITION BY machine_id) AS median_speed FROM productive_runs
)
SELECT src_seq, machine_id, order_id, speed, median_speed,
       (speed - median_speed) / nullif(
           1.4826 * median(abs(speed - median_speed)) OVER (PARTITION BY machine_id), 0) AS score
FROM centred
QUALIFY abs(score) > 3.5
