-- uses: live_returns
-- First and second windows end at the same instants, so a return is in the second window that
-- ends with it and in the next one.
SELECT symbol, live_returns.window_end + to_seconds(later) AS window_end, count(*) AS n_returns,
       avg(open_return) AS avg_open_return,
       avg(close_return) AS avg_close_return,
       stddev_samp(open_return) * (min(open_return) < max(open_return))::INT AS std_open_return,
       stddev_samp(close_return) * (min(close_return) < max(close_return))::INT AS std_close_return,
       avg_open_return / nullif(std_open_return, 0) AS volatility_open,
       avg_close_return / nullif(std_close_return, 0) AS volatility_close
FROM live_returns, (VALUES (0), (10)) AS ends(later)
GROUP BY 1, 2
