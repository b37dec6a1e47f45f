-- uses: decoded_messages
SELECT message_id, published_at, symbol, ts, id, open, high, low, close, volume
FROM decoded_messages
WHERE reason IS NULL
