-- uses: decoded_messages
WITH windows AS (
    SELECT symbol, floor(epoch(ts) / 10) * 10 - back + 15 AS window_end, max(delay) AS longest
    FROM decoded_messages, (VALUES (0), (10)) AS overlaps_by(back)
    WHERE epoch(ts) < window_end AND reason IS NULL AND delay >= 0
    GROUP BY symbol, window_end
    HAVING count(*) >= 2
)
SELECT max_delay_seconds, count(*) AS n_windows,
       count(*) FILTER (longest > max_delay_seconds) AS n_incomplete,
       n_incomplete / n_windows AS incomplete_share
FROM windows, unnest([5, 10, 30, 60, 300, 900, 3600]) AS allowed(max_delay_seconds)
GROUP BY max_delay_seconds
