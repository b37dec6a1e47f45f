-- uses: calendar_metrics
WITH ranked AS (
    SELECT period_start AS month_start,
           row_number() OVER (
               PARTITION BY period_start ORDER BY round(volatility_close, 9) DESC, symbol
           )::INT AS place,
           symbol, n_close, volatility_close
    FROM calendar_metrics
    WHERE grain = 'month' AND n_close >= 10 AND std_close_return > 0
)
SELECT ranked.*, earlier.place AS previous_place
FROM ranked
LEFT JOIN ranked AS earlier
  ON earlier.symbol = ranked.symbol AND earlier.month_start + INTERVAL 1 MONTH = ranked.month_start
WHERE ranked.place <= 10
