-- uses: history_data_lines
SELECT symbol,
       row_number() OVER (
           PARTITION BY symbol ORDER BY row_index DESC NULLS LAST, file_name DESC, line_no DESC
       ) AS position,
       row_index, open_return, close_return, file_name, line_no
FROM history_data_lines
WHERE reason IS NULL
