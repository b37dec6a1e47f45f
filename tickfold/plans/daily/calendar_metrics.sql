-- uses: daily_closes
SELECT symbol, grain, date_trunc(grain, trade_date)::DATE AS period_start, count(*) AS n_close,
       avg(close_return) AS avg_close_return,
       stddev_samp(close_return) * (min(close_return) < max(close_return))::INT AS std_close_return,
       avg_close_return / nullif(std_close_return, 0) AS volatility_close,
       product(1 + close_return) - 1 AS compound_return
FROM daily_closes, (VALUES ('month'), ('year')) AS grains(grain)
GROUP BY symbol, grain, period_start
