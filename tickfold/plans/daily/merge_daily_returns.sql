SELECT symbol, trade_date, return_id,
       CASE WHEN isfinite(open_return) THEN open_return END AS open_return,
       CASE WHEN isfinite(close_return) THEN close_return END AS close_return,
       loaded_at, min(loaded_at) OVER day AS first_loaded_at, count(*) OVER day AS n_versions
FROM (SELECT DISTINCT * FROM daily_returns)
WINDOW day AS (PARTITION BY symbol, trade_date)
QUALIFY return_id = max(return_id) OVER day
