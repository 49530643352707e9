WITH facts AS (
    SELECT scheduled_machine_id AS machine_id,
           unnest(generate_series(calc_start_date, calc_end_date, INTERVAL 1 DAY))::DATE
               AS load_date,
           scheduled_h::DOUBLE / (calc_end_date - calc_start_date + 1) AS share_h
    FROM prepare_plans
    WHERE scheduled_machine_id IS NOT NULL AND scheduled_h > 0 AND calc_end_date >= calc_start_date
    UNION ALL BY NAME SELECT machine_id, end_ts::DATE AS load_date, spent_h FROM dated_entries
)
SELECT machine_id, load_date, count(share_h) AS bookings, coalesce(sum(share_h), 0) AS booked_h,
       coalesce(sum(spent_h), 0)::DOUBLE AS logged_h
FROM facts
GROUP BY ALL
