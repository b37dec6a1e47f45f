-- uses: merge_daily_returns
WITH metrics AS (
    SELECT symbol, (max(trade_date) + 1)::TIMESTAMP AT TIME ZONE 'UTC' AS point_time,
           avg(open_return) AS avg_open_return,
           avg(close_return) AS avg_close_return,
           stddev_samp(open_return) * (min(open_return) < max(open_return))::INT AS std_open_return,
           stddev_samp(close_return)
               * (min(close_return) < max(close_return))::INT AS std_close_return,
           avg_open_return / nullif(std_open_return, 0) AS volatility_open,
           avg_close_return / nullif(std_close_return, 0) AS volatility_close
    FROM merge_daily_returns
    GROUP BY symbol
)
SELECT symbol || '_HISTORICAL' AS measurement, field, 'return' AS tag, point_time, value
FROM metrics UNPIVOT (value FOR field IN (
    avg_open_return AS avgOpenReturn, avg_close_return AS avgCloseReturn,
    std_open_return AS stdOpenReturn, std_close_return AS stdCloseReturn,
    volatility_open AS volatilityOpen, volatility_close AS volatilityClose
))
