-- uses: live_returns, history_metrics
SELECT symbol, window_end, close_return, avg_close_return AS history_avg,
       std_close_return AS history_std, (close_return - history_avg) / history_std AS z_score
FROM live_returns JOIN history_metrics USING (symbol)
WHERE history_std > 0 AND abs(z_score) > 3
