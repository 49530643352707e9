SELECT source, file_name, count(*) AS line_count,
       count(*) FILTER (f IS NULL) AS blank_lines,
       count(*) FILTER (len(f) < width) AS short_lines,
       count(*) FILTER (len(f) = width) AS full_lines,
       count(*) FILTER (len(f) > width) AS long_lines,
       long_lines = 0 AND full_lines > 0 AS well_formed
FROM export_fields
GROUP BY source, file_name
