-- uses: card_holders
SELECT card_key, holders, first_holder, last_holder, count(line_no) AS line_count,
       coalesce(sum(selling_retail_amt), 0)::DECIMAL(22, 2) AS sales_amt,
       (sales_amt * (holders - 1))::DECIMAL(22, 2) AS overstated_amt
FROM (
    SELECT card_key, count(*) AS holders, min(customer_card_id) AS first_holder,
           max(customer_card_id) AS last_holder
    FROM card_holders GROUP BY card_key HAVING holders > 1
) LEFT JOIN (
    SELECT * FROM txn_lines
    WHERE customer_sk NOT IN (1, -1) AND calendar_dt BETWEEN DATE '2019-05-09' AND DATE '2021-07-29'
) ON customer_card_sk = card_key
GROUP BY card_key, holders, first_holder, last_holder
