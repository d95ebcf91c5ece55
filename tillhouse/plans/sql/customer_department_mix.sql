-- uses: member_lines, product_hierarchy
WITH spend AS (
    SELECT customer_card_id, lvl2_id, sum(selling_retail_amt)::DECIMAL(22, 2) AS spend_amt,
           count(DISTINCT transaction_rk) AS baskets
    FROM member_lines LEFT JOIN product_hierarchy USING (item_sk) WHERE selling_retail_amt > 0 GROUP BY ALL
)
SELECT *, spend_amt::DOUBLE / sum(spend_amt) OVER (PARTITION BY customer_card_id) AS spend_share,
       spend_share * sum(spend_amt) OVER () / sum(spend_amt) OVER (PARTITION BY lvl2_id) AS affinity
FROM spend
