WITH checked AS (
    SELECT DISTINCT tick_id, symbol, ts, close,
           CASE WHEN symbol IS NULL OR ts IS NULL OR (
                    isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close)
                ) IS NOT TRUE THEN 'incomplete'
                WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'non_positive'
                WHEN open < low OR close < low OR open > high OR close > high THEN 'bad_range'
                WHEN volume < 0 OR NOT isfinite(volume) THEN 'bad_volume' END AS reason
    FROM tick_archive
), sound AS (
    SELECT *, lag(close) OVER series AS earlier, lead(close) OVER series AS later
    FROM checked
    WHERE reason IS NULL
    WINDOW series AS (PARTITION BY symbol ORDER BY ts, tick_id)
)
SELECT tick_id, symbol, ts, reason FROM checked WHERE reason IS NOT NULL
UNION ALL
SELECT tick_id, symbol, ts, 'spike'
FROM sound
WHERE (close > 2 * earlier AND close > 2 * later) OR (close < earlier / 2 AND close < later / 2)
