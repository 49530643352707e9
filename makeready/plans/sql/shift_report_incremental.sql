WITH time_entries AS (
    SELECT row_number() OVER (ORDER BY origin, seq) AS src_seq, * EXCLUDE (origin, seq)
    FROM upsert_entries
), prepare_plans AS (
    SELECT * FROM upsert_plans
)
SELECT * FROM ${shift_report_refresh}
