-- uses: written_fields
-- What the text line of each write is made of. How a number is spelled in it is left open.
SELECT write_id,
       regexp_replace(measurement, '[, ]', '\\\0', 'g')
           || if(tag = '', '', ',tag=' || regexp_replace(tag, '[, =]', '\\\0', 'g')) AS series_key,
       string_agg(regexp_replace(field, '[, =]', '\\\0', 'g'), ',' ORDER BY field) AS field_names,
       epoch_us(point_time) * 1000 AS time_ns,
       list({name: regexp_replace(field, '[, =]', '\\\0', 'g'), value: value} ORDER BY field) AS pairs
FROM written_fields
GROUP BY write_id, measurement, tag, point_time
