-- Added ticks are numbered on from the highest id that has enough unused ones after it.
-- uses: parse_ticks
WITH recorded AS (
    SELECT DISTINCT ON (tick_id) * FROM tick_archive
), roomy AS (
    SELECT tick_id
    FROM recorded
    QUALIFY coalesce(lead(tick_id::HUGEINT) OVER (ORDER BY tick_id), 9223372036854775808) - tick_id
            > (SELECT count(*) FROM parse_ticks)
), ticks AS (
    SELECT 'archive' AS origin, tick_id AS source_id, * FROM recorded
    UNION ALL BY NAME
    SELECT 'feed' AS origin, message_id AS source_id, *,
           (SELECT coalesce(max(tick_id), 0) FROM roomy)
           + row_number() OVER (ORDER BY ts, id NULLS FIRST, message_id) AS tick_id
    FROM parse_ticks
)
SELECT origin, source_id, tick_id, symbol, ts, (ts AT TIME ZONE 'UTC')::DATE AS trade_date,
       open, high, low, close, volume
FROM ticks
