-- uses: daily_closes
WITH RECURSIVE passes(symbol, n_rounds, n, kept) AS (
    SELECT symbol, 0, count(*), list(close_return) FROM daily_closes GROUP BY symbol
    UNION ALL
    SELECT symbol, n_rounds + 1, n, [x FOR x IN kept IF abs(x - centre) <= 3 * spread] AS rest
    FROM (SELECT *, list_avg(kept) AS centre, list_stddev_samp(kept) AS spread FROM passes)
    WHERE list_min(kept) < list_max(kept) AND len(rest) < len(kept)
), survivors AS (
    SELECT symbol, n, max(n_rounds) AS n_rounds, unnest(arg_max(kept, n_rounds)) AS close_return
    FROM passes
    GROUP BY symbol, n
)
SELECT symbol, n_rounds, count(*) AS n_kept, n - n_kept AS n_removed,
       avg(close_return) AS avg_close_return,
       stddev_samp(close_return) * (min(close_return) < max(close_return))::INT AS std_close_return,
       avg_close_return / nullif(std_close_return, 0) AS volatility_close
FROM survivors
GROUP BY symbol, n, n_rounds
