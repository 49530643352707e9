WITH completed_plans AS (
    SELECT * FROM pending_plans
), statuses AS (
    SELECT order_id, last(status ORDER BY src_seq) AS status FROM pending_plans GROUP BY order_id
)
SELECT order_id, status, count(*) AS slices, sum(earned_h) AS pending_earned_h,
       max(business_date) AS last_business_date
FROM ${earned_hours_detail} JOIN statuses USING (order_id)
GROUP BY ALL
