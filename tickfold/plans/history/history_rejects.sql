-- uses: history_data_lines
SELECT symbol, file_name, line_no, reason, n_fields, header_fields, line
FROM history_data_lines
WHERE reason IS NOT NULL
