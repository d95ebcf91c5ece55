-- uses: items
WITH measured AS (
    SELECT transaction_rk, line_no, load_dt, calendar_dt, customer_sk, item_no, selling_retail_amt,
           CASE WHEN item_uom_cd = 'KG' THEN 'KG' ELSE 'UNIT' END AS price_units,
           CASE WHEN item_uom_cd = 'KG' THEN item_weight ELSE item_qty END AS units
    FROM txn_lines JOIN items USING (item_sk)
    WHERE selling_retail_amt > 0 AND item_no IS NOT NULL AND units > 0
), priced AS (
    SELECT *, (((selling_retail_amt * 100)::BIGINT * 2000 + (units * 1000)::BIGINT)
               // ((units * 1000)::BIGINT * 2) * 0.01)::DECIMAL(16, 2) AS unit_price
    FROM measured
), medians AS (
    SELECT item_no, price_units, count(*) AS peer_lines,
           list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS median_price
    FROM priced GROUP BY item_no, price_units
)
SELECT *, if(peer_lines >= 10 AND median_price > 0 AND unit_price >= 10 * median_price,
             selling_retail_amt - median_price::DECIMAL(20, 2) * units, 0)::DECIMAL(22, 5) AS excess_amt
FROM priced JOIN medians USING (item_no, price_units)
