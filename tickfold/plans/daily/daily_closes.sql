-- uses: merge_daily_returns
-- The days whose current close return is finite.
SELECT symbol, trade_date, close_return FROM merge_daily_returns WHERE close_return IS NOT NULL
