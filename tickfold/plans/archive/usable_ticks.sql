-- Each archived tick once that has a symbol, a time and four finite prices.
SELECT DISTINCT * REPLACE (CASE WHEN isfinite(volume) THEN volume END AS volume),
       (ts AT TIME ZONE 'UTC')::DATE AS trade_date,
       to_timestamp(floor(epoch(ts) / 60) * 60) AS minute_start
FROM tick_archive
WHERE symbol IS NOT NULL AND ts IS NOT NULL
  AND isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close)
