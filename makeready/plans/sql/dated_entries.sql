-- The entries that have an end, with their business date.
SELECT *, end_ts::DATE - (end_ts::TIME < TIME '06:35')::INT AS business_date
FROM prepare_entries
WHERE end_ts IS NOT NULL
