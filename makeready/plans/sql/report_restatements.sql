SELECT coalesce(o.business_date, n.business_date) AS business_date,
       coalesce(o.machine, n.machine) AS machine, coalesce(o.shift, n.shift) AS shift,
       CASE WHEN o.shift IS NULL THEN 'added' WHEN n.shift IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind,
       o.earned_h AS old_earned_h, n.earned_h AS new_earned_h,
       o.target_h AS old_target_h, n.target_h AS new_target_h
FROM shift_report_refresh o FULL JOIN shift_report_incremental n
  ON o.business_date = n.business_date AND o.shift = n.shift
 AND o.machine IS NOT DISTINCT FROM n.machine
WHERE o.shift IS NULL OR n.shift IS NULL
   OR abs(o.earned_h - n.earned_h) > 0.0005 OR abs(o.target_h - n.target_h) > 0.0005
