-- uses: usable_ticks
SELECT symbol, minute_start, count(*) AS n_ticks,
       first(open ORDER BY ts, tick_id) AS open, max(high) AS high, min(low) AS low,
       last(close ORDER BY ts, tick_id) AS close,
       coalesce(sum(volume) FILTER (volume > 0), 0) AS volume,
       sum(volume * close) FILTER (volume > 0) / sum(volume) FILTER (volume > 0) AS weighted_close
FROM usable_ticks
GROUP BY symbol, minute_start
