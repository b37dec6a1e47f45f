-- uses: usable_ticks
-- Within a spell, a tick's number in its day and its number among equal closes rise in step.
WITH spells AS (
    SELECT *,
           row_number() OVER (PARTITION BY symbol, trade_date ORDER BY ts, tick_id)
           - row_number() OVER (PARTITION BY symbol, trade_date, close ORDER BY ts, tick_id) AS spell
    FROM usable_ticks
)
SELECT symbol, min(ts) AS first_ts, max(ts) AS last_ts, close, count(*) AS n_ticks
FROM spells
GROUP BY symbol, trade_date, close, spell
HAVING count(*) >= 3 AND epoch_us(max(ts)) - epoch_us(min(ts)) >= 180000000
