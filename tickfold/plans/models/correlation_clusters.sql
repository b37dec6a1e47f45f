-- uses: symbol_correlations
WITH RECURSIVE links AS (
    SELECT symbol, peer FROM symbol_correlations WHERE correlation >= 0.6
), reached(symbol, member) AS (
    SELECT DISTINCT symbol, symbol FROM daily_closes
    UNION
    SELECT reached.symbol, links.peer FROM reached JOIN links ON links.symbol = reached.member
)
SELECT symbol, min(member) AS cluster_symbol, count(*) AS cluster_size,
       (SELECT count(*) FROM links WHERE links.symbol = reached.symbol) AS n_links
FROM reached
GROUP BY symbol
