SELECT p.src_seq AS plan_seq, e.src_seq AS entry_seq, order_id, stage, entry_id, e.is_void,
       p.changed_at AS completed_at, e.changed_at
FROM typed_plan_updates p JOIN typed_entry_updates e USING (order_id, stage)
WHERE NOT p.is_void AND status = 'Concluído'
  AND e.changed_at > p.changed_at AND e.changed_at <= p.changed_at + INTERVAL 7 DAYS
