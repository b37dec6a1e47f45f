-- Each distinct message with its tick columns, and the reason if it holds no valid tick.
-- The pattern that cuts off trailing text follows objects nested up to three deep.
WITH texts AS (
    SELECT message_id, published_at, payload, count(*) AS deliveries,
           decode(payload, 'replace') AS text
    FROM tick_messages
    GROUP BY message_id, published_at, payload
), objects AS (
    SELECT *,
           regexp_extract(text, replace(
               '^[ \t\r\n]*(\{(?:ATOM|\{(?:ATOM|\{(?:ATOM)*\})*\})*\})',
               'ATOM', '"(?:[^"\\]|\\.)*"|[^"{}]'), 1) AS object,
           json_valid(object) AND NOT regexp_matches(
               regexp_replace(object, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]'
           ) AS is_json
    FROM texts
), last_values AS (
    SELECT message_id, entry.key, arg_max_null(entry.value ->> '$', entry.id) AS value,
           arg_max(entry.type, entry.id) = 'VARCHAR' AS is_text
    FROM objects, json_each(CASE WHEN is_json THEN object END) AS entry
    GROUP BY ALL
), typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 AND isfinite(try_cast(trim(value) AS DOUBLE))
                THEN try_cast(trim(value) AS DOUBLE) END AS number,
           key IN ('open', 'high', 'low', 'close') AS is_price
    FROM last_values
), ticks AS (
    SELECT message_id,
           max(value) FILTER (key = 'symbol' AND is_text) AS symbol,
           max(value) FILTER (key = 'timestamp') AS time_text,
           max(value) FILTER (key = 'id') AS id,
           max(number) FILTER (key = 'open') AS open,
           max(number) FILTER (key = 'high') AS high,
           max(number) FILTER (key = 'low') AS low,
           max(number) FILTER (key = 'close') AS close,
           max(number) FILTER (key = 'volume') AS volume,
           count(*) FILTER (is_price AND value <> '') AS n_prices,
           count(*) FILTER ((is_price OR key = 'volume') AND value <> '' AND number IS NULL) AS n_bad
    FROM typed
    GROUP BY message_id
)
SELECT message_id, published_at, payload, deliveries, symbol, id, open, high, low, close, volume,
       CASE WHEN length(time_text) = 19 AND time_text >= '0001'
             AND strftime(try_cast(time_text AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = time_text
            THEN try_cast(time_text AS TIMESTAMP) AT TIME ZONE 'UTC' END AS ts,
       (epoch_us(published_at) - epoch_us(ts)) / 1e6 AS delay,
       CASE WHEN text IS NULL OR regexp_full_match(text, '[ \t\r\n]*') THEN 'empty'
            WHEN NOT is_json THEN 'bad_json'
            WHEN symbol IS NULL OR trim(symbol, ' ') = '' THEN 'missing_symbol'
            WHEN n_prices < 4 THEN 'missing_price'
            WHEN n_bad > 0 THEN 'bad_number'
            WHEN ts IS NULL THEN 'bad_timestamp' END AS reason
FROM objects LEFT JOIN ticks USING (message_id)
