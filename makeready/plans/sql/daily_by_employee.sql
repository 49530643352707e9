SELECT employee, business_date, machine,
       sum(earned_h)::DOUBLE AS earned_h, sum(target_h)::DOUBLE AS target_h,
       sum(earned_run_h)::DOUBLE AS earned_run_h, sum(earned_setup_h)::DOUBLE AS earned_setup_h,
       sum(target_run_h)::DOUBLE AS target_run_h, sum(target_setup_h)::DOUBLE AS target_setup_h,
       sum(plan_setup_h)::DOUBLE AS plan_setup_h, sum(adjusted_run_h)::DOUBLE AS adjusted_run_h
FROM summable_detail
GROUP BY ALL
