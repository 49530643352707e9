-- The run entries with both output and hours.
SELECT *, produced_qty / spent_h::DOUBLE AS speed
FROM prepare_entries
WHERE entry_type = 'Produção' AND produced_qty > 0 AND spent_h > 0
