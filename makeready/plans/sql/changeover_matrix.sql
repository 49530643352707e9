WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY machine_id ORDER BY start_ts, src_seq) AS place,
           row_number() OVER (PARTITION BY machine_id, order_id ORDER BY start_ts, src_seq) AS own
    FROM prepare_entries
    WHERE stage = 201 AND start_ts IS NOT NULL AND entry_type IN ('Acerto', 'Produção')
), visits AS (
    SELECT machine_id, order_id, min(place) AS arrival,
           coalesce(sum(spent_h) FILTER (entry_type = 'Acerto'), 0) AS setup_h
    FROM numbered GROUP BY machine_id, order_id, place - own
), families AS (
    SELECT order_id, first(order_type ORDER BY src_seq) AS order_type
    FROM prepare_plans WHERE stage = 201 GROUP BY order_id
), switches AS (
    SELECT lag(order_type) OVER queue AS from_type, order_type AS to_type, setup_h
    FROM visits LEFT JOIN families USING (order_id)
    WINDOW queue AS (PARTITION BY machine_id ORDER BY arrival)
    QUALIFY row_number() OVER queue > 1
)
SELECT from_type, to_type, count(*) AS changeovers, sum(setup_h)::DOUBLE AS total_setup_h,
       avg(setup_h::DOUBLE) AS mean_setup_h
FROM switches
GROUP BY ALL
