WITH steps AS (
    SELECT lag(stage) OVER route AS from_stage, stage AS to_stage,
           date_diff('minute', lag(max(end_ts)) OVER route, min(start_ts)) AS gap,
           greatest(gap, 0)::DOUBLE AS wait
    FROM prepare_entries WHERE stage <> 0 AND end_ts >= start_ts GROUP BY order_id, stage
    WINDOW route AS (PARTITION BY order_id ORDER BY min(start_ts), stage)
)
SELECT from_stage, to_stage, count(*) AS handovers, count(*) FILTER (gap < 0) AS overlapping,
       avg(wait) AS mean_wait_min, median(wait) AS median_wait_min,
       quantile_cont(wait, 0.9) AS p90_wait_min
FROM steps
WHERE from_stage IS NOT NULL
GROUP BY ALL
