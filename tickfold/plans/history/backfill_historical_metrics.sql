-- uses: extend_history
-- Powers are taken about a value that every running set holds, to keep their precision.
WITH gaps AS (
    SELECT *,
           open_return - first_value(open_return IGNORE NULLS) OVER series AS open_gap,
           close_return - first_value(close_return IGNORE NULLS) OVER series AS close_gap
    FROM extend_history
    WINDOW series AS (PARTITION BY symbol ORDER BY window_end NULLS FIRST)
), running AS (
    SELECT symbol, window_end AS as_of,
           count(open_return) OVER known AS n_open,
           count(close_return) OVER known AS n_close,
           avg(open_return) OVER known AS avg_open_return,
           avg(close_return) OVER known AS avg_close_return,
           stddev_samp(open_return) OVER known
               * (min(open_return) OVER known < max(open_return) OVER known)::INT AS std_open_return,
           stddev_samp(close_return) OVER known
               * (min(close_return) OVER known < max(close_return) OVER known)::INT AS std_close_return,
           avg_open_return / nullif(std_open_return, 0) AS volatility_open,
           avg_close_return / nullif(std_close_return, 0) AS volatility_close,
           avg(open_gap ^ 1) OVER known AS open1,
           avg(open_gap ^ 2) OVER known AS open2,
           avg(open_gap ^ 3) OVER known AS open3,
           avg(open_gap ^ 4) OVER known AS open4,
           avg(close_gap ^ 1) OVER known AS close1,
           avg(close_gap ^ 2) OVER known AS close2,
           avg(close_gap ^ 3) OVER known AS close3,
           avg(close_gap ^ 4) OVER known AS close4
    FROM gaps
    WINDOW known AS (PARTITION BY symbol ORDER BY window_end NULLS FIRST)
)
SELECT * EXCLUDE (open1, open2, open3, open4, close1, close2, close3, close4),
       CASE WHEN std_open_return > 0
            THEN (open3 - 3 * open1 * open2 + 2 * open1 ^ 3) / (open2 - open1 ^ 2) ^ 1.5
       END AS skewness_open,
       CASE WHEN std_close_return > 0
            THEN (close3 - 3 * close1 * close2 + 2 * close1 ^ 3) / (close2 - close1 ^ 2) ^ 1.5
       END AS skewness_close,
       CASE WHEN std_open_return > 0
            THEN (open4 - 4 * open1 * open3 + 6 * open1 ^ 2 * open2 - 3 * open1 ^ 4)
                 / (open2 - open1 ^ 2) ^ 2 - 3
       END AS kurtosis_open,
       CASE WHEN std_close_return > 0
            THEN (close4 - 4 * close1 * close3 + 6 * close1 ^ 2 * close2 - 3 * close1 ^ 4)
                 / (close2 - close1 ^ 2) ^ 2 - 3
       END AS kurtosis_close
FROM running
WHERE as_of IS NOT NULL
