-- uses: backfill_return_points
WITH points AS (
    SELECT measurement, (point_time AT TIME ZONE 'UTC')::DATE AS point_date,
           CASE WHEN bool_and(action = 'kept') THEN 'unexpected'
                WHEN bool_and(action = 'inserted') THEN 'missing'
                WHEN bool_and(value IS NOT DISTINCT FROM previous_value) THEN 'matching'
                ELSE 'stale' END AS verdict,
           if(verdict = 'unexpected', 0, count(*) FILTER (action = 'kept')) AS n_leftover
    FROM backfill_return_points
    WHERE tag = 'return' AND starts_with(measurement, 'time_series')
      AND field IN ('open', 'high', 'low', 'close', 'volume')
    GROUP BY measurement, point_time
)
SELECT measurement, point_date,
       count(*) FILTER (verdict = 'matching') AS n_matching,
       count(*) FILTER (verdict = 'stale') AS n_stale,
       count(*) FILTER (verdict = 'missing') AS n_missing,
       count(*) FILTER (verdict = 'unexpected') AS n_unexpected,
       sum(n_leftover)::BIGINT AS n_leftover_fields
FROM points
GROUP BY measurement, point_date
