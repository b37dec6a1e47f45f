-- uses: upsert_points, window_returns
WITH backfill AS (
    SELECT 'time_series' || symbol AS measurement, 'return' AS tag, window_end AS point_time,
           field, value
    FROM window_returns UNPIVOT (value FOR field IN (
        open_return AS open, high_return AS high, low_return AS low, close_return AS close, volume
    ))
)
SELECT measurement, tag, point_time, field, coalesce(backfill.value, store.value) AS value,
       store.value AS previous_value,
       CASE WHEN store.value IS NULL THEN 'inserted'
            WHEN backfill.value IS NULL THEN 'kept'
            ELSE 'updated' END AS action
FROM backfill FULL JOIN upsert_points AS store USING (measurement, tag, point_time, field)
