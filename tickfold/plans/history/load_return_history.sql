-- uses: history_data_lines
SELECT symbol, open_return, close_return, row_index FROM history_data_lines WHERE reason IS NULL
