-- Every valid tick counts, whenever it was published. Line order is that of the message ids.
-- uses: parse_ticks, load_return_history
WITH ticks AS (
    SELECT *, to_timestamp(floor(epoch(ts) / 10) * 10 - back + 15) AS window_end
    FROM parse_ticks, (VALUES (0), (10)) AS overlaps_by(back)
    WHERE ts < window_end
), ends AS (
    SELECT symbol, window_end, count(*) AS n_ticks,
           first(ticks ORDER BY ts, id NULLS FIRST, message_id) AS a,
           last(ticks ORDER BY ts, id NULLS FIRST, message_id) AS z
    FROM ticks
    GROUP BY symbol, window_end
), changes AS (
    SELECT *,
           (z.open - a.open) / a.open AS open_change,
           (z.high - a.high) / a.high AS high_change,
           (z.low - a.low) / a.low AS low_change,
           (z.close - a.close) / a.close AS close_change
    FROM ends
), recorded_returns AS (
    SELECT symbol, window_end, n_ticks,
           CASE WHEN isfinite(open_change) THEN open_change END AS open_return,
           CASE WHEN isfinite(high_change) THEN high_change END AS high_return,
           CASE WHEN isfinite(low_change) THEN low_change END AS low_return,
           CASE WHEN isfinite(close_change) THEN close_change END AS close_return,
           z.volume AS volume
    FROM changes
    WHERE n_ticks >= 2
)
SELECT symbol, window_end, n_ticks, open_return, high_return, low_return, close_return, volume,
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
FROM (FROM load_return_history UNION ALL BY NAME FROM recorded_returns)
WINDOW known AS (PARTITION BY symbol ORDER BY window_end NULLS FIRST)
QUALIFY window_end IS NOT NULL
