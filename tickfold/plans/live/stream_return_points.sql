-- uses: live_returns
SELECT symbol, window_end AS point_time, 'time_series' || symbol AS measurement, 'return' AS tag,
       n_ticks, open_return AS open, high_return AS high, low_return AS low, close_return AS close,
       volume, id
FROM live_returns
