-- uses: core_transactions
WITH worth AS (
    SELECT customer_card_id, coalesce(sum(e2e_margin), 0)::DECIMAL(30, 7) AS margin,
           coalesce(sum(selling_retail_amt), 0) AS sales
    FROM core_transactions WHERE calendar_dt >= DATE '2020-07-31' GROUP BY ALL
), placed AS (
    SELECT *, 1 + 10 * (row_number() OVER (ORDER BY margin DESC, customer_card_id) - 1) // count(*) OVER () AS d
    FROM worth
)
SELECT d::INTEGER AS decile, count(*) AS customers, sum(margin)::DECIMAL(30, 7) AS margin_amt,
       min(margin) AS min_value, max(margin) AS max_value, sum(sales)::DECIMAL(22, 2) AS sales_amt,
       (sum(sum(margin)) OVER (ORDER BY d))::DOUBLE / nullif(sum(sum(margin)) OVER (), 0)::DOUBLE
           AS cum_margin_share
FROM placed GROUP BY d
