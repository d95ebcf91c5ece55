-- uses: member_lines
WITH buyers AS (
    SELECT customer_card_id,
           (DATE '2021-07-29' - max(calendar_dt) FILTER (selling_retail_amt > 0))::INTEGER AS recency_days,
           count(DISTINCT transaction_rk) FILTER (selling_retail_amt > 0) AS baskets,
           sum(selling_retail_amt)::DECIMAL(22, 2) AS sales_amt
    FROM member_lines GROUP BY ALL HAVING baskets > 0
), scored AS (
    SELECT *,
           (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
           (1 + 5 * (rank() OVER (ORDER BY baskets) - 1) // count(*) OVER ())::INTEGER AS f_score,
           (1 + 5 * (rank() OVER (ORDER BY sales_amt) - 1) // count(*) OVER ())::INTEGER AS m_score
    FROM buyers
)
SELECT *, concat(r_score, f_score, m_score) AS segment FROM scored
