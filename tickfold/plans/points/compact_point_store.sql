-- uses: upsert_points
WITH days AS (
    SELECT measurement, tag, (point_time AT TIME ZONE 'UTC')::DATE AS point_date,
           sum(n_writes)::BIGINT AS n_written, count(*) AS n_settled,
           count(DISTINCT point_time) AS n_times,
           dense_rank() OVER (ORDER BY point_date DESC) <= 3 AS is_kept
    FROM upsert_points
    GROUP BY measurement, tag, point_date
)
SELECT measurement, tag, point_date, if(is_kept, 'compacted', 'expired') AS action, n_written,
       n_written - n_settled AS n_superseded, if(is_kept, 0, n_settled) AS n_expired,
       if(is_kept, n_settled, 0) AS n_values, if(is_kept, n_times, 0) AS n_points
FROM days
