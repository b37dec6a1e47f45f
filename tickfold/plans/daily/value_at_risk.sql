-- uses: daily_closes
WITH series AS (
    SELECT symbol, count(*) AS n, list(close_return ORDER BY close_return) AS ascending
    FROM daily_closes
    GROUP BY symbol
)
SELECT symbol, confidence, n, (n * (100 - confidence) + 99) // 100 AS n_tail,
       -ascending[n_tail] AS value_at_risk, -list_avg(ascending[1:n_tail]) AS expected_shortfall
FROM series, (VALUES (95), (99)) AS levels(confidence)
