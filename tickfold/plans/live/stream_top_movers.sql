-- uses: live_returns
SELECT window_end,
       row_number() OVER (
           PARTITION BY window_end ORDER BY round(abs(close_return), 12) DESC, symbol
       )::INT AS place,
       symbol, close_return, n_ticks
FROM live_returns
WHERE close_return <> 0
QUALIFY place <= 5
