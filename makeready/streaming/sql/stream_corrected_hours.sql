WITH time_entries AS (
    SELECT seq AS src_seq, * EXCLUDE (origin, seq) FROM upsert_entries
)
SELECT machine_id, business_date, count(*) AS entries,
       coalesce(sum(spent_h), 0)::DOUBLE AS spent_h,
       coalesce(sum(produced_qty), 0)::BIGINT AS produced_qty
FROM ${dated_entries}
GROUP BY ALL
