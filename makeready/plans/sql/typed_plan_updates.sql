-- Each delivered plan update that has a stage once, typed and filtered as the plan is.
WITH production_plans AS (
    SELECT DISTINCT update_seq AS src_seq, * EXCLUDE (update_seq, changed_at, is_void)
    FROM plan_updates
)
SELECT DISTINCT u.changed_at, u.is_void, p.*
FROM ${prepare_plans} p JOIN plan_updates u ON u.update_seq = p.src_seq
WHERE p.stage IS NOT NULL
