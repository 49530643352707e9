WITH days AS (
    SELECT machine_id, end_ts::DATE AS change_date,
           ln(sum(produced_qty) / sum(spent_h)::DOUBLE) AS level
    FROM productive_runs WHERE end_ts IS NOT NULL GROUP BY ALL
), cuts AS (
    SELECT machine_id, change_date, count(*) OVER earlier AS m, count(*) OVER later AS n,
           m * var_pop(level) OVER earlier + n * var_pop(level) OVER later AS squares,
           exp(avg(level) OVER earlier) AS speed_before, exp(avg(level) OVER later) AS speed_after
    FROM days
    WINDOW earlier AS (PARTITION BY machine_id ORDER BY change_date
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           later AS (PARTITION BY machine_id ORDER BY change_date
                     ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
), best AS (
    SELECT * FROM cuts WHERE m >= 14 AND n >= 14
    QUALIFY squares <= min(squares) OVER (PARTITION BY machine_id) + 1e-9
)
SELECT machine_id, m + n AS run_days, change_date, speed_before, speed_after
FROM best
QUALIFY row_number() OVER (PARTITION BY machine_id ORDER BY change_date) = 1
