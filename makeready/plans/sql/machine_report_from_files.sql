WITH time_entries AS (
    SELECT row_number() OVER (ORDER BY file_name, record_no) AS src_seq,
           * EXCLUDE (file_name, record_no)
    FROM read_entry_csv
), production_plans AS (
    SELECT row_number() OVER (ORDER BY file_name, record_no) AS src_seq,
           * EXCLUDE (file_name, record_no)
    FROM read_plan_tsv
)
SELECT * FROM ${machine_report}
