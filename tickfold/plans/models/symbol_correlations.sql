-- uses: daily_closes
-- Every ordered pair of symbols that share 30 days on which both vary.
SELECT own.symbol, other.symbol AS peer, count(*) AS n_days,
       corr(own.close_return, other.close_return) AS correlation
FROM daily_closes AS own
JOIN daily_closes AS other ON own.trade_date = other.trade_date AND own.symbol <> other.symbol
GROUP BY own.symbol, other.symbol
HAVING n_days >= 30
   AND min(own.close_return) < max(own.close_return)
   AND min(other.close_return) < max(other.close_return)
