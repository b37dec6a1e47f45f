-- uses: calendar_metrics, ratio_ranking
WITH months AS (
    FROM calendar_metrics WHERE grain = 'month'
), candidates AS (
    SELECT (period_start + INTERVAL 1 MONTH)::DATE AS month_start, months.symbol,
           place IS NOT NULL AS is_held, coalesce(previous_place <= 10, false) AS was_held
    FROM months
    LEFT JOIN ratio_ranking ON ratio_ranking.symbol = months.symbol AND month_start = period_start
    WHERE months.n_close >= 10 AND std_close_return > 0
), results AS (
    SELECT month_start, count(*) FILTER (is_held)::INT AS n_held,
           count(*) FILTER (is_held AND NOT was_held)::INT AS n_entered,
           avg(coalesce(compound_return, 0)) FILTER (is_held) AS strategy_return,
           avg(coalesce(compound_return, 0)) AS benchmark_return
    FROM candidates
    LEFT JOIN months ON months.symbol = candidates.symbol AND period_start = month_start
    WHERE month_start IN (SELECT period_start FROM months)
    GROUP BY month_start
)
SELECT *, product(1 + strategy_return) OVER (ORDER BY month_start) AS strategy_wealth,
       product(1 + benchmark_return) OVER (ORDER BY month_start) AS benchmark_wealth
FROM results
