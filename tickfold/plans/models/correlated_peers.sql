-- uses: symbol_correlations
SELECT symbol,
       row_number() OVER (PARTITION BY symbol ORDER BY round(correlation, 9) DESC, peer)::INT
           AS place,
       peer, n_days, correlation
FROM symbol_correlations
QUALIFY place <= 5
