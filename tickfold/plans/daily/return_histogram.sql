-- uses: daily_closes
WITH bins AS (
    SELECT symbol, least(greatest(floor(200 * close_return), -21), 20)::INT AS bin, count(*) AS n
    FROM daily_closes
    GROUP BY ALL
)
SELECT *, n / sum(n) OVER (PARTITION BY symbol) AS share,
       sum(n) OVER (PARTITION BY symbol ORDER BY bin) / sum(n) OVER (PARTITION BY symbol)
           AS cumulative_share
FROM bins
