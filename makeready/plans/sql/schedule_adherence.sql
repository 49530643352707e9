WITH places AS (
    SELECT order_id, stage, list(DISTINCT machine_id) AS machines FROM prepare_entries GROUP BY ALL
)
SELECT scheduled_machine_id, date_trunc('month', calc_end_date)::DATE AS month_start,
       count(*) AS jobs, count(*) FILTER (finish_date > calc_end_date) AS late_jobs,
       avg(finish_date - calc_end_date) AS mean_delay_days,
       max(finish_date - calc_end_date) AS max_delay_days,
       count(machines) FILTER (list_contains(machines, scheduled_machine_id) IS NOT TRUE)
           AS moved_jobs
FROM completed_plans LEFT JOIN places USING (order_id, stage)
WHERE calc_end_date IS NOT NULL AND finish_date IS NOT NULL
GROUP BY 1, 2
