-- uses: member_purchases
WITH spend AS (
    SELECT customer_card_id, lvl4_id, sum(selling_retail_amt)::DOUBLE AS amount FROM member_purchases
    WHERE calendar_dt BETWEEN DATE '2019-08-02' AND DATE '2020-07-30' GROUP BY ALL
), outcomes AS (
    SELECT customer_card_id,
           ln(1 + sum(if(calendar_dt > DATE '2020-07-30', selling_retail_amt, 0))::DOUBLE) AS y
    FROM member_purchases SEMI JOIN spend USING (customer_card_id) GROUP BY ALL
), dense AS (
    SELECT lvl4_id, ln(1 + coalesce(amount, 0)) AS x, y
    FROM outcomes CROSS JOIN (SELECT DISTINCT lvl4_id FROM spend WHERE lvl4_id IS NOT NULL)
    LEFT JOIN spend USING (customer_card_id, lvl4_id)
)
SELECT lvl4_id, (row_number() OVER (ORDER BY round(abs(corr(x, y)), 9) DESC, lvl4_id))::INTEGER AS feature_rank,
       corr(x, y) AS correlation, count(*) FILTER (x > 0) AS buyers
FROM dense GROUP BY lvl4_id HAVING min(x) < max(x) AND min(y) < max(y)
QUALIFY feature_rank <= 100
