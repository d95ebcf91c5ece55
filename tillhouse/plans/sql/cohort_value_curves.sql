-- uses: core_transactions
WITH members AS (
    SELECT customer_card_id, date_trunc('month', min(calendar_dt))::DATE AS cohort_month
    FROM core_transactions WHERE selling_retail_amt > 0 GROUP BY ALL
), grid AS (
    SELECT *, unnest(range(date_diff('month', cohort_month, DATE '2021-08-01')))::INTEGER AS months_since
    FROM members
), monthly AS (
    SELECT cohort_month, months_since, count(DISTINCT g.customer_card_id) AS cohort_size,
           count(DISTINCT g.customer_card_id) FILTER (selling_retail_amt > 0) AS buyers,
           buyers::DOUBLE / cohort_size AS retention,
           coalesce(sum(e2e_margin), 0)::DECIMAL(30, 7) AS margin_amt
    FROM grid g LEFT JOIN core_transactions t
        ON t.customer_card_id = g.customer_card_id
       AND date_trunc('month', calendar_dt) = cohort_month + to_months(months_since)
    GROUP BY cohort_month, months_since
)
SELECT *, (sum(margin_amt) OVER (PARTITION BY cohort_month ORDER BY months_since))::DOUBLE / cohort_size
    AS value_per_customer
FROM monthly
