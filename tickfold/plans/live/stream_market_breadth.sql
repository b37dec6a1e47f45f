-- uses: live_returns
SELECT window_end,
       count(*) FILTER (close_return > 0) AS n_up,
       count(*) FILTER (close_return < 0) AS n_down,
       count(*) FILTER (close_return = 0) AS n_flat,
       avg(close_return) AS avg_close_return,
       stddev_samp(close_return) * (min(close_return) < max(close_return))::INT AS std_close_return
FROM live_returns
WHERE close_return IS NOT NULL
GROUP BY window_end
