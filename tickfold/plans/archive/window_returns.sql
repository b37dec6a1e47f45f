-- uses: usable_ticks
WITH ticks AS (
    SELECT *, to_timestamp(floor(epoch(ts) / 10) * 10 - back + 15) AS window_end
    FROM usable_ticks, (VALUES (0), (10)) AS overlaps_by(back)
    WHERE ts < window_end
), ends AS (
    SELECT symbol, window_end, count(*) AS n_ticks,
           first(ticks ORDER BY ts, tick_id) AS a,
           last(ticks ORDER BY ts, tick_id) AS z
    FROM ticks
    GROUP BY symbol, window_end
), changes AS (
    SELECT *,
           (z.open - a.open) / a.open AS open_change,
           (z.high - a.high) / a.high AS high_change,
           (z.low - a.low) / a.low AS low_change,
           (z.close - a.close) / a.close AS close_change
    FROM ends
)
SELECT symbol, window_end - INTERVAL 15 SECONDS AS window_start, window_end, n_ticks,
       CASE WHEN isfinite(open_change) THEN open_change END AS open_return,
       CASE WHEN isfinite(high_change) THEN high_change END AS high_return,
       CASE WHEN isfinite(low_change) THEN low_change END AS low_return,
       CASE WHEN isfinite(close_change) THEN close_change END AS close_return,
       z.volume AS volume, z.tick_id AS last_tick_id
FROM changes
WHERE n_ticks >= 2
