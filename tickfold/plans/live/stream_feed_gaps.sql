WITH steps AS (
    SELECT routing_key,
           lag(published_at) OVER (PARTITION BY routing_key ORDER BY published_at) AS gap_start,
           published_at AS gap_end
    FROM tick_messages
    WHERE routing_key IS NOT NULL
)
SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM steps
WHERE gap_seconds > 60 AND floor(epoch(gap_start) / 86400) = floor(epoch(gap_end) / 86400)
