SELECT *, max(planned_qty) OVER (PARTITION BY order_id) AS order_planned_qty
FROM typed_entries
WHERE machine_id IS NOT NULL AND regexp_full_match(order_id, '\d{6}[A-Za-z]?')
