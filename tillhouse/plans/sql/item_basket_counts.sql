-- uses: products_in_region
SELECT p.item_sk, count(DISTINCT transaction_rk) AS baskets
FROM products_in_region p
LEFT JOIN txn_lines l
    ON l.item_sk = p.item_sk AND calendar_dt BETWEEN DATE '2021-04-29' AND DATE '2021-07-29'
GROUP BY p.item_sk
