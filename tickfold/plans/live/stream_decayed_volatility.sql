-- uses: live_returns
SELECT symbol, window_end, count(*) OVER known AS n,
       sqrt(list_reduce(
           list(close_return * close_return) OVER known,
           lambda level, square: 0.94 * level + 0.06 * square
       )) AS decayed_vol
FROM live_returns
WHERE close_return IS NOT NULL
WINDOW known AS (PARTITION BY symbol ORDER BY window_end)
