-- Per distinct write and field name, the last entry that has a name and a finite value.
WITH entries AS (
    SELECT write_id, measurement, coalesce(tag, '') AS tag, point_time,
           unnest(fields) AS entry, generate_subscripts(fields, 1) AS place
    FROM point_writes
)
SELECT write_id, measurement, tag, point_time, entry.name AS field,
       arg_max(entry.value, place) AS value
FROM entries
WHERE entry.name <> '' AND isfinite(entry.value)
GROUP BY ALL
