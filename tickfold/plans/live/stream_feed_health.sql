-- uses: decoded_messages
SELECT to_timestamp(floor(epoch(published_at) / 60) * 60) AS minute_start,
       sum(deliveries)::BIGINT AS n_deliveries,
       count(*) AS n_messages,
       count(reason) AS n_invalid,
       count(*) FILTER (reason IS NULL AND delay < 0) AS n_early,
       count(*) FILTER (reason IS NULL AND delay > 30) AS n_late,
       count(*) FILTER (reason IS NULL AND delay BETWEEN 0 AND 30) AS n_timely,
       count(DISTINCT symbol) FILTER (reason IS NULL) AS n_symbols
FROM decoded_messages
GROUP BY minute_start
