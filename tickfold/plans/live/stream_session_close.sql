-- uses: stream_arrival_returns, load_return_history
WITH sessions AS (
    SELECT published_at AS session_end
    FROM (SELECT DISTINCT published_at FROM tick_messages)
    QUALIFY coalesce(
        lead(published_at) OVER (ORDER BY published_at) > published_at + INTERVAL 1 HOUR, true)
), tallies AS (
    SELECT symbol, session_end, count(*) AS n_windows, max(window_end) AS last_window_end,
           arg_max_null(close_return, window_end) AS last_close_return
    FROM stream_arrival_returns
    ASOF JOIN sessions ON window_end - INTERVAL 15 SECOND <= session_end
    GROUP BY symbol, session_end
)
SELECT tallies.*, count(open_return) AS n_open, count(close_return) AS n_close,
       avg(open_return) AS avg_open_return,
       avg(close_return) AS avg_close_return,
       stddev_samp(open_return) * (min(open_return) < max(open_return))::INT AS std_open_return,
       stddev_samp(close_return) * (min(close_return) < max(close_return))::INT AS std_close_return,
       avg_open_return / nullif(std_open_return, 0) AS volatility_open,
       avg_close_return / nullif(std_close_return, 0) AS volatility_close
FROM tallies
JOIN (FROM load_return_history UNION ALL BY NAME FROM stream_arrival_returns) USING (symbol)
WHERE coalesce(window_end <= last_window_end, true)
GROUP BY symbol, session_end, n_windows, last_window_end, last_close_return
