-- uses: usable_ticks, suspect_ticks, window_returns
WITH sound_ticks AS (
    SELECT *, floor(epoch(ts) / 10) * 10 - back AS start
    FROM usable_ticks ANTI JOIN suspect_ticks USING (tick_id),
         (VALUES (0), (10)) AS overlaps_by(back)
    WHERE epoch(ts) < start + 15
), sound_windows AS (
    SELECT symbol, list(close ORDER BY ts, tick_id) AS closes,
           (closes[-1] - closes[1]) / closes[1] AS sound
    FROM sound_ticks
    GROUP BY symbol, start
), returns AS (
    SELECT symbol, sound FROM sound_windows WHERE len(closes) >= 2 AND isfinite(sound)
    UNION ALL BY NAME
    SELECT symbol, close_return AS raw FROM window_returns WHERE close_return IS NOT NULL
)
SELECT symbol, count(raw) AS n_raw, count(sound) AS n_sound,
       avg(raw) AS avg_raw_return, avg(sound) AS avg_sound_return,
       stddev_samp(raw) * (min(raw) < max(raw))::INT AS std_raw_return,
       stddev_samp(sound) * (min(sound) < max(sound))::INT AS std_sound_return,
       avg_raw_return / nullif(std_raw_return, 0) AS volatility_raw,
       avg_sound_return / nullif(std_sound_return, 0) AS volatility_sound
FROM returns
GROUP BY symbol
