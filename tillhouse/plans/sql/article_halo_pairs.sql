-- uses: items
WITH contents AS (
    SELECT DISTINCT transaction_rk, item_no FROM txn_lines JOIN items USING (item_sk)
    WHERE selling_retail_amt > 0 AND item_no IS NOT NULL
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY item_no) AS baskets FROM contents
)
SELECT a.item_no,
       (row_number() OVER (PARTITION BY a.item_no
                           ORDER BY count(*)::DOUBLE / b.baskets DESC, count(*) DESC, b.item_no))::INTEGER
           AS partner_rank,
       b.item_no AS partner_item_no, count(*) AS pair_baskets, count(*)::DOUBLE / a.baskets AS confidence,
       confidence * (SELECT count(DISTINCT transaction_rk) FROM contents) / b.baskets AS lift
FROM counted a JOIN counted b ON a.transaction_rk = b.transaction_rk AND a.item_no <> b.item_no
GROUP BY a.item_no, a.baskets, b.item_no, b.baskets HAVING count(*) >= 5
QUALIFY partner_rank <= 10
