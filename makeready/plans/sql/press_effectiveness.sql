WITH facts AS (
    SELECT machine, business_date, entry_type, spent_h, total_cost FROM dated_entries
    WHERE stage = 201
    UNION ALL BY NAME SELECT machine, business_date, earned_h FROM summable_detail
), monthly AS (
    SELECT machine, date_trunc('month', business_date)::DATE AS month_start,
           coalesce(sum(spent_h), 0)::DOUBLE AS logged_h,
           coalesce(sum(spent_h) FILTER (entry_type = 'Ocioso'), 0)::DOUBLE AS idle_h,
           coalesce(sum(total_cost), 0)::DOUBLE AS logged_cost,
           coalesce(sum(earned_h), 0)::DOUBLE AS earned_h
    FROM facts GROUP BY ALL
)
SELECT *, (logged_h - idle_h) / nullif(logged_h, 0) AS availability,
       earned_h / nullif(logged_h - idle_h, 0) AS performance,
       logged_cost / nullif(earned_h, 0) AS cost_per_earned_h
FROM monthly
