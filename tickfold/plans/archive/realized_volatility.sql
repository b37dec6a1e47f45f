-- uses: usable_ticks
WITH minutes AS (
    SELECT symbol, trade_date, minute_start, last(close ORDER BY ts, tick_id) AS price
    FROM usable_ticks
    WHERE close > 0
    GROUP BY ALL
), moves AS (
    SELECT *, (price - lag(price) OVER series) / lag(price) OVER series AS change
    FROM minutes
    WINDOW series AS (PARTITION BY symbol, trade_date ORDER BY minute_start)
)
SELECT symbol, trade_date, count(*) AS n_returns, sqrt(sum(change * change)) AS realized_vol,
       sqrt(sum(least(change, 0) * least(change, 0))) AS downside_vol,
       max(abs(change)) AS largest_move
FROM moves
WHERE change IS NOT NULL
GROUP BY symbol, trade_date
