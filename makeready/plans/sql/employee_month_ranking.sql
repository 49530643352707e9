WITH ranked AS (
    SELECT month_start, employee, sum(d.earned_h)::DOUBLE AS earned_h,
           sum(d.target_h)::DOUBLE AS target_h,
           sum(d.earned_h)::DOUBLE / nullif(sum(d.target_h), 0) AS attainment,
           count(DISTINCT business_date) AS days_worked,
           rank() OVER (PARTITION BY month_start ORDER BY sum(d.earned_h) DESC) AS earned_rank
    FROM summable_detail d GROUP BY month_start, employee
)
SELECT r.*, p.earned_rank AS previous_rank
FROM ranked r LEFT JOIN ranked p
  ON p.employee = r.employee AND p.month_start + INTERVAL 1 MONTH = r.month_start
