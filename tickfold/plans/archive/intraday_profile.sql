-- uses: window_returns
WITH sizes AS (
    SELECT symbol, abs(close_return) AS size, avg(size) OVER (PARTITION BY symbol) AS whole_day,
           window_end AT TIME ZONE 'UTC' AS clock
    FROM window_returns
    WHERE close_return IS NOT NULL
)
SELECT symbol, (60 * hour(clock) + minute(clock) // 5 * 5)::INT AS minute_of_day,
       count(*) AS n_returns, avg(size) AS avg_size,
       avg_size / nullif(max(whole_day), 0) AS relative_size
FROM sizes
GROUP BY symbol, minute_of_day
