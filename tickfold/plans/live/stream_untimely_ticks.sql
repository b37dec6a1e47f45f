-- uses: decoded_messages
SELECT message_id, published_at, symbol, ts, id, open, high, low, close, volume,
       if(delay < 0, 'early', 'late') AS timeliness
FROM decoded_messages
WHERE reason IS NULL AND delay NOT BETWEEN 0 AND 30
