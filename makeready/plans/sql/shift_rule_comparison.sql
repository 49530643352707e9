SELECT month_start, s.shift AS start_shift, d.shift AS duration_shift, count(*) AS slices,
       sum(s.earned_h)::DOUBLE AS earned_h,
       count(*) / sum(count(*)) OVER (PARTITION BY month_start, s.shift) AS slice_share
FROM summable_detail s JOIN earned_hours_by_duration d USING (order_id, employee, calc_date)
GROUP BY 1, 2, 3
