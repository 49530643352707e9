SELECT machine_id, stop_code, count(*) AS stops, sum(spent_h)::DOUBLE AS idle_h,
       coalesce(sum(total_cost), 0)::DOUBLE AS idle_cost, row_number() OVER ranking AS code_rank,
       (sum(sum(spent_h)) OVER ranking)::DOUBLE
           / sum(sum(spent_h)) OVER (PARTITION BY machine_id) AS cumulative_share
FROM prepare_entries
WHERE entry_type = 'Ocioso' AND spent_h > 0
GROUP BY machine_id, stop_code
WINDOW ranking AS (PARTITION BY machine_id ORDER BY sum(spent_h) DESC, stop_code NULLS LAST)
