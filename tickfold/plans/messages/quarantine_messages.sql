-- uses: decoded_messages
SELECT message_id, published_at, reason, coalesce(octet_length(payload), 0) AS n_bytes, deliveries
FROM decoded_messages
WHERE reason IS NOT NULL
