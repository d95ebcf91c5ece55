-- uses: member_lines, product_hierarchy
WITH bought AS (
    SELECT customer_card_id, master_article, count(DISTINCT transaction_rk) AS baskets,
           sum(selling_retail_amt)::DECIMAL(22, 2) AS spend_amt, max(calendar_dt) AS last_dt
    FROM member_lines JOIN product_hierarchy h USING (item_sk)
    WHERE calendar_dt >= DATE '2020-07-31' AND selling_retail_amt > 0 AND master_article IS NOT NULL
      AND NOT EXISTS (FROM excluded_articles e WHERE e.item_no = h.item_no AND lower(region_desc) = 'atlantic')
    GROUP BY ALL
)
SELECT customer_card_id,
       (row_number() OVER (PARTITION BY customer_card_id
                           ORDER BY baskets DESC, spend_amt DESC, master_article))::INTEGER AS article_rank,
       master_article, baskets, spend_amt, last_dt
FROM bought QUALIFY article_rank <= 10
