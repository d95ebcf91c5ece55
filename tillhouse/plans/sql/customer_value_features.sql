-- uses: core_transactions
WITH aged AS (
    SELECT *, (DATE '2021-07-29' - calendar_dt)::INTEGER AS age, coalesce(selling_retail_amt, 0) AS amount
    FROM core_transactions
), rhythm AS (
    SELECT customer_card_id, min(age) AS recency_days, max(age) AS tenure_days, count(*) AS purchase_days,
           median(gap)::DOUBLE AS median_gap_days
    FROM (
        SELECT customer_card_id, age, age - lag(age) OVER (PARTITION BY customer_card_id ORDER BY age) AS gap
        FROM aged WHERE amount > 0 GROUP BY customer_card_id, age
    )
    GROUP BY customer_card_id HAVING recency_days <= 728
)
SELECT r.*,
       count(DISTINCT transaction_rk) FILTER (age < 364 AND amount > 0) AS baskets_52w,
       count(DISTINCT store_physical_location_no) FILTER (age < 364 AND amount > 0) AS stores_52w,
       count(DISTINCT lvl3_id) FILTER (age < 364 AND amount > 0) AS categories_52w,
       sum(if(age < 364, amount, 0))::DECIMAL(22, 2) AS sales_52w,
       coalesce(sum(e2e_margin) FILTER (age < 364), 0)::DECIMAL(30, 7) AS margin_52w,
       (sum(if(promo_sales_ind_cd IN ('Y', 'y'), amount, 0)) FILTER (age < 364 AND amount > 0))::DOUBLE
           / (sum(amount) FILTER (age < 364 AND amount > 0))::DOUBLE AS promo_share_52w,
       sum(if(age < 84, amount, 0))::DECIMAL(22, 2) AS sales_12w,
       sum(if(age < 28, amount, 0))::DECIMAL(22, 2) AS sales_4w
FROM rhythm r JOIN aged USING (customer_card_id)
GROUP BY ALL
