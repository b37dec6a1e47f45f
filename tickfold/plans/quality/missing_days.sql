WITH days AS (
    SELECT DISTINCT symbol, trade_date, dense_rank() OVER (ORDER BY trade_date) AS trading_day
    FROM daily_returns
)
SELECT symbol, lag(trade_date) OVER series AS day_before, trade_date AS day_after,
       trading_day - lag(trading_day) OVER series - 1 AS n_missing
FROM days
WINDOW series AS (PARTITION BY symbol ORDER BY trade_date)
QUALIFY n_missing > 0
