WITH shares AS (
    SELECT order_id, employee, end_ts::DATE AS calc_date, machine AS logged_machine, spent_h,
           spent_h::DOUBLE / sum(spent_h) OVER (PARTITION BY order_id, employee, end_ts::DATE)
               AS part
    FROM prepare_entries WHERE stage = 201 AND entry_type IN ('Acerto', 'Produção') AND spent_h > 0
)
SELECT month_start, machine AS credited_machine, logged_machine,
       count(DISTINCT (order_id, employee, calc_date)) AS slices, sum(spent_h)::DOUBLE AS logged_h,
       sum(earned_h * part) AS misplaced_earned_h
FROM shares JOIN summable_detail USING (order_id, employee, calc_date)
WHERE logged_machine IS NOT NULL AND logged_machine IS DISTINCT FROM machine
GROUP BY ALL
