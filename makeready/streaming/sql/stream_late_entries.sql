SELECT src_seq, machine_id, order_id, business_date,
       max(business_date) OVER (PARTITION BY machine_id ORDER BY src_seq) AS reached_date,
       reached_date - business_date AS days_late
FROM dated_entries
QUALIFY days_late > 0
