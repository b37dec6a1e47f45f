-- uses: written_fields
SELECT measurement, tag, point_time, field, arg_max(value, write_id) AS value,
       max(write_id) AS write_id, count(*) AS n_writes
FROM written_fields
GROUP BY measurement, tag, point_time, field
