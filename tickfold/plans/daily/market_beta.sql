-- uses: daily_closes
WITH pairs AS (
    SELECT *, avg(close_return) OVER (PARTITION BY trade_date) AS market FROM daily_closes
)
SELECT symbol, count(*) AS n_days,
       if(min(close_return) < max(close_return), regr_slope(close_return, market), 0) AS beta,
       avg(close_return) - beta * avg(market) AS alpha,
       if(min(close_return) < max(close_return), corr(close_return, market) ^ 2, NULL) AS r_squared
FROM pairs
GROUP BY symbol
HAVING n_days >= 30 AND min(market) < max(market)
