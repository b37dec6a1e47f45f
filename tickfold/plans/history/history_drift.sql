-- uses: extend_history
WITH sides AS (
    SELECT symbol, close_return,
           CASE WHEN origin = 'history' THEN close_return END AS earlier,
           CASE WHEN origin = 'window' THEN close_return END AS recent
    FROM extend_history
    WHERE close_return IS NOT NULL
), shares AS (
    SELECT *,
           count(earlier) OVER at_most / count(earlier) OVER whole
               - count(recent) OVER at_most / count(recent) OVER whole AS gap
    FROM sides
    WINDOW whole AS (PARTITION BY symbol), at_most AS (PARTITION BY symbol ORDER BY close_return)
)
SELECT symbol, count(earlier) AS n_old, count(recent) AS n_new,
       avg(recent) - avg(earlier) AS mean_shift,
       CASE WHEN min(earlier) < max(earlier) THEN stddev_samp(recent) / stddev_samp(earlier)
       END AS std_ratio,
       max(abs(gap)) AS max_share_gap
FROM shares
GROUP BY symbol
HAVING n_old >= 2 AND n_new >= 2
