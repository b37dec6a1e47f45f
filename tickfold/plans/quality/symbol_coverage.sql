-- uses: load_return_history, usable_ticks, parse_ticks
SELECT symbol, coalesce(n_history, 0) AS n_history, last_archived_ts, last_published_at,
       CASE WHEN n_history IS NULL AND symbol <> upper(trim(symbol, ' ')) THEN 'misspelled'
            WHEN n_history IS NULL THEN 'no_history'
            WHEN last_archived_ts IS NULL AND last_published_at IS NULL THEN 'no_ticks'
            ELSE 'ok' END AS status
FROM (SELECT symbol, count(*) AS n_history FROM load_return_history GROUP BY symbol)
FULL JOIN (SELECT symbol, max(ts) AS last_archived_ts FROM usable_ticks GROUP BY symbol)
    USING (symbol)
FULL JOIN (SELECT symbol, max(published_at) AS last_published_at FROM parse_ticks GROUP BY symbol)
    USING (symbol)
