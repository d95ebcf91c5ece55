-- The future values come from repeating their equation until the discount has worn off.
-- uses: core_transactions
WITH RECURSIVE periods AS (
    SELECT customer_card_id, (calendar_dt - DATE '2019-05-10') // 28 + 1 AS p,
           bool_or(selling_retail_amt > 0) AS bought, sum(e2e_margin) AS margin
    FROM core_transactions WHERE calendar_dt >= DATE '2019-05-10' GROUP BY ALL
), held AS (
    SELECT p, p - max(if(bought, p, NULL)) OVER own AS idle,
           coalesce(lead(bought) OVER own, false) AS buys, coalesce(lead(margin) OVER own, 0) AS earns
    FROM (SELECT DISTINCT customer_card_id FROM periods) CROSS JOIN range(1, 30) numbers(p)
    LEFT JOIN periods USING (customer_card_id, p)
    WINDOW own AS (PARTITION BY customer_card_id ORDER BY p)
    QUALIFY idle IS NOT NULL
), states AS (
    SELECT s::INTEGER AS state, count(*) FILTER (p < 29) AS transitions,
           coalesce(avg(buys::INTEGER) FILTER (p < 29), 0)::DOUBLE AS buy_rate,
           coalesce(avg(earns) FILTER (p < 29), 0)::DOUBLE AS next_margin,
           count(*) FILTER (p = 29) AS customers_now
    FROM range(7) numbers(s) LEFT JOIN held ON least(idle, 6) = s GROUP BY s
), steps AS (
    SELECT 0 AS n, list(buy_rate ORDER BY state) AS b, list(next_margin ORDER BY state) AS m, m AS v
    FROM states
    UNION ALL
    SELECT n + 1, b, m, [m[i] + 0.99 * (b[i] * v[1] + (1 - b[i]) * v[least(i + 1, 7)]) FOR i IN range(1, 8)]
    FROM steps WHERE n < 3500
)
SELECT states.*, v[state + 1] AS future_value FROM states JOIN steps ON n = 3500
