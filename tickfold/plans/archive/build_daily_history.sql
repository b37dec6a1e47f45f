-- uses: usable_ticks
WITH days AS (
    SELECT symbol, trade_date, first(open ORDER BY ts, tick_id) AS day_open,
           last(close ORDER BY ts, tick_id) AS day_close
    FROM usable_ticks
    GROUP BY symbol, trade_date
), changes AS (
    SELECT *, row_number() OVER series - 1 AS row_index,
           (day_open - lag(day_open) OVER series) / lag(day_open) OVER series AS open_change,
           (day_close - lag(day_close) OVER series) / lag(day_close) OVER series AS close_change
    FROM days
    WINDOW series AS (PARTITION BY symbol ORDER BY trade_date)
)
SELECT symbol, trade_date, row_index, day_open, day_close,
       CASE WHEN isfinite(open_change) THEN open_change END AS open_return,
       CASE WHEN isfinite(close_change) THEN close_change END AS close_return
FROM changes
