-- uses: stream_return_points, stream_historical_metrics
SELECT measurement, tag, point_time, field, value
FROM stream_return_points UNPIVOT (value FOR field IN (open, close, high, low, volume))
UNION ALL
SELECT measurement, 'return', as_of, field, value
FROM stream_historical_metrics UNPIVOT (value FOR field IN (
    avg_open_return AS avgOpenReturn, avg_close_return AS avgCloseReturn,
    std_open_return AS stdOpenReturn, std_close_return AS stdCloseReturn,
    volatility_open AS volatilityOpen, volatility_close AS volatilityClose
))
