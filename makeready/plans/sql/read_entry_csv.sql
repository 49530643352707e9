SELECT * EXCLUDE (source) FROM entry_records WHERE source = 'entry_csv_lines'
