-- uses: live_returns, load_return_history
SELECT symbol, window_end AS as_of, symbol || '_HISTORICAL' AS measurement,
       count(open_return) OVER known AS n_open,
       count(close_return) OVER known AS n_close,
       avg(open_return) OVER known AS avg_open_return,
       avg(close_return) OVER known AS avg_close_return,
       stddev_samp(open_return) OVER known
           * (min(open_return) OVER known < max(open_return) OVER known)::INT AS std_open_return,
       stddev_samp(close_return) OVER known
           * (min(close_return) OVER known < max(close_return) OVER known)::INT AS std_close_return,
       avg_open_return / nullif(std_open_return, 0) AS volatility_open,
       avg_close_return / nullif(std_close_return, 0) AS volatility_close
FROM (FROM load_return_history UNION ALL BY NAME FROM live_returns)
WINDOW known AS (PARTITION BY symbol ORDER BY window_end NULLS FIRST)
QUALIFY window_end IS NOT NULL
