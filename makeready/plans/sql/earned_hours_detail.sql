SELECT * EXCLUDE (cap_percent, stage),
       CASE WHEN hour(end_ts) >= 22 THEN date_diff('minute', TIME '22:00', end_ts::TIME)
            WHEN hour(end_ts) >= 14 THEN date_diff('minute', TIME '14:00', end_ts::TIME)
            WHEN hour(end_ts) >= 6 THEN date_diff('minute', TIME '06:00', end_ts::TIME)
            ELSE 0 END::DOUBLE AS into_shift_min,
       CASE WHEN start_ts IS NULL THEN 'Sem Registro'
            WHEN hour(start_ts) BETWEEN 6 AND 13 THEN '1 Turno'
            WHEN hour(start_ts) BETWEEN 14 AND 21 THEN '2 Turno'
            ELSE '3 Turno' END AS shift
FROM allocated_slices
WHERE cap_percent = 110 AND stage = 201
