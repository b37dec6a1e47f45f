-- uses: merge_daily_returns
WITH gaps AS (
    SELECT symbol, open_return, close_return,
           CASE WHEN min(open_return) OVER series < max(open_return) OVER series
                THEN open_return - avg(open_return) OVER series END AS open_gap,
           CASE WHEN min(close_return) OVER series < max(close_return) OVER series
                THEN close_return - avg(close_return) OVER series END AS close_gap
    FROM merge_daily_returns
    WINDOW series AS (PARTITION BY symbol)
)
SELECT symbol, count(open_return) AS n_open, count(close_return) AS n_close,
       avg(open_gap ^ 3) / avg(open_gap ^ 2) ^ 1.5 AS skewness_open,
       avg(close_gap ^ 3) / avg(close_gap ^ 2) ^ 1.5 AS skewness_close,
       avg(open_gap ^ 4) / avg(open_gap ^ 2) ^ 2 - 3 AS kurtosis_open,
       avg(close_gap ^ 4) / avg(close_gap ^ 2) ^ 2 - 3 AS kurtosis_close
FROM gaps
GROUP BY symbol
