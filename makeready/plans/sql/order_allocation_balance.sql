SELECT order_id, count(*) AS slices, sum(setup_h + run_h)::DOUBLE AS actual_h,
       max(plan_setup_h + plan_run_h)::DOUBLE AS planned_h,
       max(plan_setup_h + adjusted_run_h)::DOUBLE AS creditable_h,
       sum(d.earned_h)::DOUBLE AS earned_h, sum(d.target_h)::DOUBLE AS target_h,
       (max(plan_setup_h + adjusted_run_h) - sum(d.earned_h))::DOUBLE AS unearned_h,
       (max(plan_setup_h + plan_run_h) - sum(d.target_h))::DOUBLE AS lost_target_h,
       max(order_produced_qty - capped_qty)::DOUBLE AS uncredited_qty
FROM summable_detail d
GROUP BY order_id
