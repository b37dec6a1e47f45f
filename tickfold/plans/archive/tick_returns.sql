-- uses: usable_ticks
WITH changes AS (
    SELECT *, lag(tick_id) OVER series AS previous_tick_id,
           (open - lag(open) OVER series) / lag(open) OVER series AS open_change,
           (high - lag(high) OVER series) / lag(high) OVER series AS high_change,
           (low - lag(low) OVER series) / lag(low) OVER series AS low_change,
           (close - lag(close) OVER series) / lag(close) OVER series AS close_change
    FROM usable_ticks
    WINDOW series AS (PARTITION BY symbol ORDER BY ts, tick_id)
)
SELECT tick_id, symbol, ts, previous_tick_id,
       CASE WHEN isfinite(open_change) THEN open_change END AS open_return,
       CASE WHEN isfinite(high_change) THEN high_change END AS high_return,
       CASE WHEN isfinite(low_change) THEN low_change END AS low_return,
       CASE WHEN isfinite(close_change) THEN close_change END AS close_return,
       volume
FROM changes
WHERE previous_tick_id IS NOT NULL
