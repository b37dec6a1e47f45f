-- uses: parse_ticks
WITH ticks AS (
    SELECT *, floor(epoch(ts) / 86400) AS day FROM parse_ticks WHERE ts <= published_at
), days AS (
    SELECT symbol, day, count(*) AS n_day_ticks,
           first(ticks ORDER BY ts, id NULLS FIRST, message_id) AS a,
           last(ticks ORDER BY ts, id NULLS FIRST, message_id) AS z
    FROM ticks
    GROUP BY symbol, day
    QUALIFY day = max(day) OVER (PARTITION BY symbol)
)
SELECT symbol, z.ts AS ts, z.message_id AS message_id, z.close AS close, a.open AS day_open,
       CASE WHEN isfinite((z.close - a.open) / a.open) THEN (z.close - a.open) / a.open
       END AS day_return,
       n_day_ticks
FROM days
