-- uses: daily_closes
WITH compounded AS (
    SELECT *, product(1 + close_return) OVER (PARTITION BY symbol ORDER BY trade_date) AS wealth
    FROM daily_closes
    WHERE close_return > -1
), falls AS (
    SELECT *,
           1 - wealth / greatest(1, max(wealth) OVER (PARTITION BY symbol ORDER BY trade_date))
               AS drawdown
    FROM compounded
), compared AS (
    SELECT *, max(drawdown) OVER (PARTITION BY symbol) AS worst FROM falls
)
SELECT symbol, count(*) AS n_days, arg_max(wealth, trade_date) - 1 AS total_return,
       max(drawdown) AS max_drawdown,
       min(trade_date) FILTER (worst > 0 AND worst - drawdown <= 1e-9) AS trough_date,
       arg_max(drawdown, trade_date) AS last_drawdown
FROM compared
GROUP BY symbol
