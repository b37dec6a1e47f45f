-- uses: window_returns
WITH pairs AS (
    SELECT a.symbol, a.close_return AS earlier, z.close_return AS later
    FROM window_returns AS a JOIN window_returns AS z
      ON a.symbol = z.symbol AND a.window_end + INTERVAL 10 SECONDS = z.window_end
    WHERE earlier IS NOT NULL AND later IS NOT NULL
)
SELECT symbol, count(*) AS n_pairs,
       CASE WHEN min(earlier) < max(earlier) AND min(later) < max(later)
            THEN corr(earlier, later) END AS correlation,
       avg((sign(earlier) = sign(later))::INT) FILTER (earlier <> 0 AND later <> 0)
           AS same_sign_share
FROM pairs
GROUP BY symbol
