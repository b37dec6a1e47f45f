-- uses: daily_closes
SELECT symbol, trade_date, min(trade_date) OVER recent AS first_date,
       count(*) OVER recent AS n_close,
       avg(close_return) OVER recent AS avg_close_return,
       stddev_samp(close_return) OVER recent
           * (min(close_return) OVER recent < max(close_return) OVER recent)::INT AS std_close_return,
       avg_close_return / nullif(std_close_return, 0) AS volatility_close
FROM daily_closes
WINDOW recent AS (PARTITION BY symbol ORDER BY trade_date ROWS 19 PRECEDING)
