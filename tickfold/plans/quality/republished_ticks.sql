-- uses: parse_ticks
SELECT id, symbol, min(ts) AS ts, if(id IS NULL, 'content', 'id') AS matched_by,
       count(*) AS n_messages,
       min(published_at) AS first_published_at, max(published_at) AS last_published_at,
       count(DISTINCT content) > 1 AS differs
FROM (SELECT *, struct_pack(ts, open, high, low, close, volume) AS content FROM parse_ticks)
GROUP BY id, symbol, if(id IS NULL, content, NULL)
HAVING count(*) > 1
