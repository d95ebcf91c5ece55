SELECT r.transaction_rk, r.line_no, r.customer_sk, r.item_sk, r.transaction_tm, r.selling_retail_amt, sale.*,
       (r.transaction_tm::DATE - sale_tm::DATE)::INTEGER AS days_between
FROM (SELECT * FROM txn_lines WHERE customer_sk NOT IN (1, -1) AND selling_retail_amt < 0) r
LEFT JOIN LATERAL (
    SELECT p.transaction_rk AS sale_transaction_rk, p.transaction_tm AS sale_tm,
           p.selling_retail_amt AS sale_amt
    FROM txn_lines p
    WHERE p.customer_sk = r.customer_sk AND p.item_sk = r.item_sk AND p.selling_retail_amt > 0
      AND p.transaction_tm < r.transaction_tm
    ORDER BY p.transaction_tm DESC, p.transaction_rk DESC, p.line_no DESC, p.selling_retail_amt DESC
    LIMIT 1
) sale ON true
