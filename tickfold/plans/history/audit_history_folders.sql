-- uses: history_data_lines
WITH lines AS (
    SELECT *, cells IS NOT NULL AND reason IS NULL AS kept
    FROM history_lines LEFT JOIN history_data_lines USING (symbol, file_name, line_no, line)
)
SELECT symbol,
       count(DISTINCT file_name) AS n_files,
       n_files - count(DISTINCT file_name) FILTER (kept) AS n_empty_files,
       count(*) FILTER (kept) AS n_kept,
       count(*) FILTER (reason = 'field_count') AS n_field_count,
       count(*) FILTER (reason = 'bad_number') AS n_bad_number,
       count(*) FILTER (kept AND cells[1] = '') + count(*) FILTER (kept AND cells[2] = '')
           AS n_zero_filled,
       count(row_index) FILTER (kept) - count(DISTINCT row_index) FILTER (kept) AS n_overlap,
       n_bad_number = 0 AS strict_ok
FROM lines
GROUP BY symbol
