SELECT machine_id, count(*) AS runs,
       CASE WHEN runs > 2 AND count(DISTINCT x) > 1 THEN regr_intercept(y, x) END AS fixed_h,
       CASE WHEN runs > 2 AND count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS hours_per_thousand,
       CASE WHEN runs > 2 AND count(DISTINCT x) > 1 AND count(DISTINCT y) > 1
            THEN corr(y, x) ^ 2 END AS r_squared
FROM (SELECT machine_id, produced_qty / 1000 AS x, spent_h::DOUBLE AS y FROM productive_runs)
GROUP BY machine_id
