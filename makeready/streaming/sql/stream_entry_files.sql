WITH time_entries AS (
    SELECT {file_name: file_name, record_no: record_no} AS src_seq,
           * EXCLUDE (file_name, record_no)
    FROM read_entry_csv
)
SELECT src_seq.file_name, * EXCLUDE (src_seq, order_planned_qty) FROM ${prepare_entries}
