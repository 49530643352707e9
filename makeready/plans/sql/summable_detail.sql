-- The detail with its month, and its measures as exact decimals that are 0 where they were null.
SELECT order_id, employee, calc_date, machine, shift, business_date, order_produced_qty,
       date_trunc('month', business_date)::DATE AS month_start,
       coalesce(COLUMNS('.*_h$|capped_qty'), 0)::DECIMAL(28, 3) AS "\0"
FROM earned_hours_detail
