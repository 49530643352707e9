-- Every archived line as a list of fields; a blank line has none.
WITH latin1 AS (
    SELECT 'entry_tsv_lines' AS source, 18 AS width, * FROM entry_tsv_lines
    UNION ALL SELECT 'plan_tsv_lines', 28, * FROM plan_tsv_lines
), lines AS (
    SELECT 'entry_csv_lines' AS source, 18 AS width, ',' AS sep, src_seq, file_name,
           line_text AS line
    FROM entry_csv_lines
    UNION ALL
    SELECT source, width, chr(9), src_seq, file_name,
           array_to_string(
               [chr(('0x' || b)::INT) FOR b IN regexp_extract_all(hex(line_bytes), '..')], '')
    FROM latin1
), split AS (
    SELECT *, CASE sep
        WHEN ',' THEN regexp_extract_all(line || sep, '("(?:[^"]|"")*"|[^,]*),', 1)
        ELSE regexp_extract_all(line || sep, '("(?:[^"]|"")*"|[^\t]*)\t', 1) END AS quoted
    FROM lines
), unquoted AS (
    SELECT *, [if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f) FOR f IN quoted] AS texts FROM split
)
SELECT source, width, src_seq, file_name,
       CASE WHEN regexp_matches(line, '[^ \t]')
            THEN [if(list_contains(markers, f), NULL, f) FOR f IN texts] END AS f
FROM unquoted JOIN missing_markers ON true
