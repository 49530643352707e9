-- Earned and target hours of every stage's slices, under each of five caps.
WITH totals AS (
    SELECT * REPLACE (setup_h::DOUBLE AS setup_h, run_h::DOUBLE AS run_h),
           count(*) OVER job AS slices,
           (sum(produced_qty) OVER job)::BIGINT AS order_produced_qty,
           (sum(setup_h) OVER job)::DOUBLE AS all_setup_h,
           (sum(run_h) OVER job)::DOUBLE AS all_run_h,
           unnest([100, 105, 110, 120, 150]) AS cap_percent
    FROM stage_slices
    WINDOW job AS (PARTITION BY order_id, stage)
), shares AS (
    SELECT *,
           CASE WHEN order_planned_qty IS NOT NULL THEN
               least(order_produced_qty, order_planned_qty * (cap_percent / 100)) END AS capped_qty,
           capped_qty * plan_run_h / nullif(order_planned_qty, 0) AS adjusted_run_h,
           if(slices = 1, plan_setup_h,
              plan_setup_h / nullif(all_setup_h, 0) * setup_h) AS earned_setup_h,
           if(slices = 1, adjusted_run_h,
              adjusted_run_h / nullif(all_run_h, 0) * run_h) AS earned_run_h
    FROM totals
    WHERE order_produced_qty > 0
), rounded AS (
    SELECT cap_percent, stage, order_id, employee, calc_date, machine, start_ts, end_ts,
           order_planned_qty, produced_qty, order_produced_qty,
           round_even(COLUMNS('.*_h$|capped_qty') * 1000, 0) / 1000 AS "\0"
    FROM shares
), targets AS (
    SELECT *,
           plan_setup_h * (setup_h / nullif(sum(setup_h::DECIMAL(28, 3)) OVER job, 0)::DOUBLE) AS a,
           plan_run_h * (run_h / nullif(sum(run_h::DECIMAL(28, 3)) OVER job, 0)::DOUBLE) AS b
    FROM rounded
    WINDOW job AS (PARTITION BY cap_percent, order_id, stage)
)
SELECT cap_percent, stage, order_id, employee, calc_date, machine, start_ts, end_ts,
       plan_setup_h, plan_run_h, coalesce(order_planned_qty, 0) AS order_planned_qty,
       coalesce(produced_qty, 0) AS produced_qty, setup_h, run_h, order_produced_qty, capped_qty,
       adjusted_run_h, earned_setup_h, earned_run_h,
       round_even((coalesce(earned_setup_h, 0) + coalesce(earned_run_h, 0)) * 1000, 0) / 1000
           AS earned_h,
       round_even(a * 1000, 0) / 1000 AS target_setup_h,
       round_even(b * 1000, 0) / 1000 AS target_run_h,
       round_even((a + b) * 1000, 0) / 1000 AS target_h,
       calc_date - (end_ts::TIME < TIME '06:35')::INT AS business_date
FROM targets
