-- uses: merge_daily_returns
SELECT symbol, trade_date, open_return, close_return,
       if(close_return < 0, round(1 / (1 + close_return)), 1 / round(1 + close_return)) AS new_shares
FROM merge_daily_returns
WHERE close_return > -1 AND new_shares <> 1
  AND abs((1 + open_return) * new_shares - 1) <= 0.05
  AND abs((1 + close_return) * new_shares - 1) <= 0.05
