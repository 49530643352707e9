SELECT * EXCLUDE (into_shift_min, shift),
       date_diff('minute', start_ts, end_ts)::DOUBLE AS elapsed_min,
       CASE WHEN elapsed_min <= 30 AND hour(start_ts) < 6 THEN '3 Turno'
            WHEN elapsed_min <= 30 AND hour(start_ts) < 14 THEN '1 Turno'
            WHEN elapsed_min <= 30 AND hour(start_ts) < 22 THEN '2 Turno'
            ELSE 'Sem Registro' END AS shift
FROM earned_hours_detail
