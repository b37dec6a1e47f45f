-- uses: extend_history
SELECT scope, count(open_return) AS n_open, count(close_return) AS n_close,
       avg(open_return) AS avg_open_return,
       avg(close_return) AS avg_close_return,
       stddev_samp(open_return) * (min(open_return) < max(open_return))::INT AS std_open_return,
       stddev_samp(close_return) * (min(close_return) < max(close_return))::INT AS std_close_return,
       avg_open_return / nullif(std_open_return, 0) AS volatility_open,
       avg_close_return / nullif(std_close_return, 0) AS volatility_close
FROM (VALUES ('history'), ('window'), ('all')) AS scopes(scope)
LEFT JOIN extend_history ON scope IN (origin, 'all')
GROUP BY scope
