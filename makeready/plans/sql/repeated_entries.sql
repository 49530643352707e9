WITH versions AS (
    SELECT entry_id, count(*) AS versions
    FROM (SELECT DISTINCT * EXCLUDE (src_seq) FROM prepare_entries)
    GROUP BY entry_id
)
SELECT entry_id, count(*) AS copies, versions, min(src_seq) AS first_seq, max(src_seq) AS last_seq,
       (sum(coalesce(spent_h, 0)) - last(coalesce(spent_h, 0) ORDER BY src_seq))::DOUBLE
           AS surplus_h
FROM prepare_entries JOIN versions USING (entry_id)
GROUP BY entry_id, versions
HAVING count(*) > 1
