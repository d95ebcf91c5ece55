-- uses: core_transactions
SELECT cutoff_dt, customer_card_id, (min(age) FILTER (age >= 0 AND bought))::INTEGER AS recency_days,
       count(DISTINCT transaction_rk) FILTER (age >= 0 AND bought) AS baskets,
       coalesce(sum(selling_retail_amt) FILTER (age >= 0), 0)::DECIMAL(22, 2) AS sales_amt,
       coalesce(sum(e2e_margin) FILTER (age >= 0), 0)::DECIMAL(30, 7) AS margin_amt,
       coalesce(sum(selling_retail_amt) FILTER (age < 0), 0)::DECIMAL(22, 2) AS label_sales_amt,
       coalesce(sum(e2e_margin) FILTER (age < 0), 0)::DECIMAL(30, 7) AS label_margin_amt,
       max(if(age < 0 AND bought, 1, 0)) AS label_bought
FROM (
    SELECT *, cutoff_dt - calendar_dt AS age, selling_retail_amt > 0 AS bought
    FROM core_transactions,
         unnest(['2020-05-07', '2020-06-04', '2020-07-02', '2020-07-30']::DATE[]) cutoffs(cutoff_dt)
)
WHERE age BETWEEN -364 AND 363
GROUP BY ALL HAVING baskets > 0
