-- uses: usable_ticks
WITH ticks AS (
    SELECT *, (floor(epoch(ts) / slide) - back) * slide AS start
    FROM usable_ticks,
         (VALUES (15, 10), (60, 40), (300, 200), (900, 600)) AS horizons(window_seconds, slide),
         (VALUES (0), (1)) AS overlaps_by(back)
    WHERE epoch(ts) < start + window_seconds
), windows AS (
    SELECT symbol, window_seconds, list(close ORDER BY ts, tick_id) AS closes,
           (closes[-1] - closes[1]) / closes[1] AS close_return
    FROM ticks
    GROUP BY symbol, window_seconds, start
)
SELECT symbol, window_seconds, count(*) AS n_close,
       avg(close_return) AS avg_close_return,
       stddev_samp(close_return) * (min(close_return) < max(close_return))::INT AS std_close_return,
       avg_close_return / nullif(std_close_return, 0) AS volatility_close
FROM windows
WHERE len(closes) >= 2 AND isfinite(close_return)
GROUP BY symbol, window_seconds
