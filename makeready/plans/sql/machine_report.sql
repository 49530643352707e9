SELECT business_date, machine,
       sum(d.earned_h)::DOUBLE AS earned_h,
       (sum(sum(d.earned_h)) OVER so_far)::DOUBLE AS earned_mtd_h,
       sum(d.target_h)::DOUBLE AS target_h,
       (sum(sum(d.target_h)) OVER so_far)::DOUBLE AS target_mtd_h
FROM summable_detail d
GROUP BY machine, month_start, business_date
WINDOW so_far AS (PARTITION BY machine, month_start ORDER BY business_date)
