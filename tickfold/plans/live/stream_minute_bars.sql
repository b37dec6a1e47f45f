-- uses: decoded_messages
SELECT symbol, to_timestamp(floor(epoch(ts) / 60) * 60) AS minute_start, count(*) AS n_ticks,
       first(open ORDER BY ts, id NULLS FIRST, message_id) AS open,
       max(high) AS high, min(low) AS low,
       last(close ORDER BY ts, id NULLS FIRST, message_id) AS close,
       coalesce(sum(volume) FILTER (volume > 0), 0) AS volume,
       sum(volume * close) FILTER (volume > 0) / sum(volume) FILTER (volume > 0) AS weighted_close
FROM decoded_messages
WHERE reason IS NULL AND delay BETWEEN 0 AND 30
GROUP BY symbol, minute_start
