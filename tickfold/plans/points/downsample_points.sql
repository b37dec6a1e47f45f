-- uses: upsert_points
SELECT measurement, tag, field, to_timestamp(floor(epoch(point_time) / 3600) * 3600) AS hour_start,
       count(*) AS n_points, min(value) AS min_value, max(value) AS max_value,
       avg(value) AS avg_value, arg_max(value, point_time) AS last_value
FROM upsert_points
GROUP BY ALL
