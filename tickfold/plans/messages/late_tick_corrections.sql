-- uses: decoded_messages
WITH ticks AS (
    SELECT *, to_timestamp(floor(epoch(ts) / 10) * 10 - back + 15) AS window_end
    FROM decoded_messages, (VALUES (0), (10)) AS overlaps_by(back)
    WHERE ts < window_end AND reason IS NULL AND delay >= 0
), ends AS (
    SELECT symbol, window_end, count(*) AS n_ticks, count(*) FILTER (delay > 30) AS n_late,
           list(close ORDER BY ts, id NULLS FIRST, message_id) FILTER (delay <= 30) AS timely,
           first(ticks ORDER BY ts, id NULLS FIRST, message_id) AS a,
           last(ticks ORDER BY ts, id NULLS FIRST, message_id) AS z
    FROM ticks
    GROUP BY symbol, window_end
), changes AS (
    SELECT *,
           CASE WHEN len(timely) >= 2 THEN (timely[-1] - timely[1]) / timely[1] END AS old_change,
           (z.open - a.open) / a.open AS open_change,
           (z.high - a.high) / a.high AS high_change,
           (z.low - a.low) / a.low AS low_change,
           (z.close - a.close) / a.close AS close_change
    FROM ends
)
SELECT symbol, window_end, CASE WHEN len(timely) >= 2 THEN 'update' ELSE 'insert' END AS action,
       n_ticks, n_late,
       CASE WHEN isfinite(open_change) THEN open_change END AS open_return,
       CASE WHEN isfinite(high_change) THEN high_change END AS high_return,
       CASE WHEN isfinite(low_change) THEN low_change END AS low_return,
       CASE WHEN isfinite(close_change) THEN close_change END AS close_return,
       z.volume AS volume,
       CASE WHEN isfinite(old_change) THEN old_change END AS old_close_return
FROM changes
WHERE n_ticks >= 2 AND n_late > 0
