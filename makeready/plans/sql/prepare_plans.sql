SELECT * FROM typed_plans WHERE regexp_full_match(order_id, '\d{6}[A-Za-z]?')
