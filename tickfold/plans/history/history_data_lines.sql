-- Every line that is neither blank nor a header, with its cells and, if it is dropped, the reason.
WITH split AS (
    SELECT *,
           [CASE WHEN regexp_full_match(cell, '"(?:[^"]|"")*"') THEN cell[2:-2] ELSE cell END
            FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS cells
    FROM history_lines
    WHERE trim(line, ' ') <> ''
), typed AS (
    SELECT *, len(cells)::INT AS n_fields, first_value(len(cells)::INT) OVER file AS header_fields,
           [CASE WHEN cell = '' THEN 0
                 WHEN regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 THEN try_cast(trim(cell) AS DOUBLE) END
            FOR cell IN cells[1:2]] AS numbers
    FROM split
    WINDOW file AS (PARTITION BY symbol, file_name ORDER BY line_no)
    QUALIFY row_number() OVER file > 1
)
SELECT *, numbers[1] AS open_return, numbers[2] AS close_return,
       CASE WHEN regexp_full_match(cells[3], '\d{1,18}') THEN cells[3]::BIGINT END AS row_index,
       CASE WHEN n_fields <> header_fields OR n_fields < 2 THEN 'field_count'
            WHEN (isfinite(open_return) AND isfinite(close_return)) IS NOT TRUE THEN 'bad_number'
       END AS reason
FROM typed
