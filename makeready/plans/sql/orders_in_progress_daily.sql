WITH spans AS (
    SELECT min(start_ts)::DATE AS first_date, max(end_ts)::DATE AS last_date
    FROM prepare_entries WHERE end_ts >= start_ts GROUP BY order_id
), days AS (
    SELECT unnest(generate_series(min(first_date), max(last_date), INTERVAL 1 DAY))::DATE
               AS floor_date
    FROM spans
)
SELECT floor_date, count(*) FILTER (first_date = floor_date) AS started,
       count(*) FILTER (last_date = floor_date) AS finished, count(first_date) AS in_progress,
       avg(floor_date - first_date) AS mean_age_days
FROM days LEFT JOIN spans ON floor_date BETWEEN first_date AND last_date
GROUP BY floor_date
