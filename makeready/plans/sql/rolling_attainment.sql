SELECT machine, business_date,
       (sum(sum(earned_h)) OVER one_week)::DOUBLE AS earned_7d_h,
       (sum(sum(target_h)) OVER one_week)::DOUBLE AS target_7d_h,
       earned_7d_h / nullif(target_7d_h, 0) AS attainment_7d,
       (sum(sum(earned_h)) OVER four_weeks)::DOUBLE AS earned_28d_h,
       (sum(sum(target_h)) OVER four_weeks)::DOUBLE AS target_28d_h,
       earned_28d_h / nullif(target_28d_h, 0) AS attainment_28d
FROM summable_detail
GROUP BY machine, business_date
WINDOW one_week AS (PARTITION BY machine ORDER BY business_date RANGE INTERVAL 6 DAYS PRECEDING),
       four_weeks AS (PARTITION BY machine ORDER BY business_date RANGE INTERVAL 27 DAYS PRECEDING)
