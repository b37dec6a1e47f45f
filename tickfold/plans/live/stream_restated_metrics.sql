WITH loads AS (
    SELECT DISTINCT symbol, loaded_at FROM daily_returns
), known AS (
    SELECT loads.symbol, loads.loaded_at, trade_date,
           arg_max_null(CASE WHEN isfinite(close_return) THEN close_return END, return_id)
               AS close_return
    FROM loads
    JOIN daily_returns AS log ON log.symbol = loads.symbol AND log.loaded_at <= loads.loaded_at
    GROUP BY ALL
)
SELECT symbol, loaded_at, count(*) AS n_days, count(close_return) AS n_close,
       avg(close_return) AS avg_close_return,
       stddev_samp(close_return) * (min(close_return) < max(close_return))::INT AS std_close_return,
       avg_close_return / nullif(std_close_return, 0) AS volatility_close
FROM known
GROUP BY symbol, loaded_at
