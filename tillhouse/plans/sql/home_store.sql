-- uses: core_transactions
SELECT customer_card_id, store_physical_location_no, national_banner_desc, home_baskets,
       count(*) OVER own AS stores, home_baskets::DOUBLE / sum(home_baskets) OVER own AS home_share
FROM (
    SELECT customer_card_id, store_physical_location_no, national_banner_desc,
           count(DISTINCT transaction_rk) AS home_baskets, max(calendar_dt) AS last_dt
    FROM core_transactions WHERE calendar_dt >= DATE '2020-07-31' AND selling_retail_amt > 0 GROUP BY ALL
)
WINDOW own AS (PARTITION BY customer_card_id)
QUALIFY row_number() OVER (
    PARTITION BY customer_card_id ORDER BY home_baskets DESC, last_dt DESC, store_physical_location_no) = 1
