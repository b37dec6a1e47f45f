-- uses: daily_closes
WITH tested AS (
    SELECT *,
           CASE WHEN min(close_return) OVER earlier = max(close_return) OVER earlier
                THEN min(close_return) OVER earlier
                ELSE avg(close_return) OVER earlier - 2.326 * stddev_samp(close_return) OVER earlier
           END AS loss_limit
    FROM daily_closes
    WINDOW earlier AS (
        PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
    QUALIFY count(*) OVER earlier >= 30
)
SELECT symbol, year(trade_date)::INT AS trade_year, count(*) AS n_tested,
       count(*) FILTER (close_return < loss_limit) AS n_breaches,
       n_breaches / n_tested AS breach_rate,
       max(loss_limit - close_return) FILTER (close_return < loss_limit) AS worst_excess
FROM tested
GROUP BY symbol, trade_year
