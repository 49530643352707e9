SELECT employee, min(src_seq) AS first_seq, row_number() OVER (ORDER BY min(src_seq)) AS seen_no
FROM typed_entries
GROUP BY employee
