-- uses: member_lines
SELECT customer_card_id, count(*) FILTER (baskets >= 5) AS busy_days,
       min(calendar_dt) FILTER (baskets >= 5) AS first_busy_dt,
       max(calendar_dt) FILTER (baskets >= 5) AS last_busy_dt,
       max(baskets) AS peak_baskets, first(calendar_dt ORDER BY baskets DESC, calendar_dt) AS peak_dt,
       coalesce(sum(amount), 0)::DECIMAL(22, 2) AS sales_amt,
       sum(n)::DOUBLE / (SELECT count(*) FROM member_lines) AS line_share
FROM (
    SELECT customer_card_id, calendar_dt, count(DISTINCT transaction_rk) AS baskets, count(*) AS n,
           sum(selling_retail_amt) AS amount
    FROM member_lines GROUP BY ALL
)
GROUP BY customer_card_id HAVING busy_days > 0
