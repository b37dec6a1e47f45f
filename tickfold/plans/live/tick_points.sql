-- uses: parse_ticks
SELECT 'time_series' || symbol AS measurement, ts AS point_time, 'price' AS tag,
       open, close, high, low, volume, message_id
FROM parse_ticks
QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY id DESC NULLS LAST, message_id DESC) = 1
