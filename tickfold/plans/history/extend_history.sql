-- uses: load_return_history, window_returns
SELECT symbol, 'window' AS origin, open_return, close_return, window_end, last_tick_id
FROM window_returns
UNION ALL
SELECT symbol, 'history', open_return, close_return, NULL, NULL FROM load_return_history
