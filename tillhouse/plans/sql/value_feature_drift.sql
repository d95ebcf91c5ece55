-- uses: core_transactions
WITH examples AS (
    SELECT cutoff_dt = DATE '2020-07-30' AS is_base,
           (min(cutoff_dt - calendar_dt) FILTER (selling_retail_amt > 0))::DECIMAL(30, 7) AS recency_days,
           (count(DISTINCT transaction_rk) FILTER (selling_retail_amt > 0))::DECIMAL(30, 7) AS baskets,
           coalesce(sum(selling_retail_amt), 0)::DECIMAL(30, 7) AS sales_amt,
           coalesce(sum(e2e_margin), 0)::DECIMAL(30, 7) AS margin_amt
    FROM core_transactions, unnest(['2020-07-30', '2021-07-29']::DATE[]) cutoffs(cutoff_dt)
    WHERE cutoff_dt - calendar_dt BETWEEN 0 AND 363
    GROUP BY cutoff_dt, customer_card_id HAVING baskets > 0
), cells AS (
    FROM examples UNPIVOT (value FOR feature IN (recency_days, baskets, sales_amt, margin_amt))
), edges AS (
    SELECT feature, list_sort(list_distinct([sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)])) AS edges
    FROM (SELECT feature, list(value ORDER BY value) AS sorted FROM cells WHERE is_base GROUP BY feature)
), counts AS (
    SELECT feature, bin_no::INTEGER AS bin_no, any_value(edges[bin_no]) AS upper_edge,
           count(*) FILTER (inside AND is_base) AS base_customers,
           count(*) FILTER (inside AND NOT is_base) AS current_customers
    FROM (SELECT *, bin_no = 1 + len([edge FOR edge IN edges IF edge < value]) AS inside
          FROM (SELECT *, unnest(range(1, len(edges) + 2)) AS bin_no FROM edges) JOIN cells USING (feature))
    GROUP BY feature, bin_no
), shares AS (
    SELECT *, (base_customers + 0.5) / sum(base_customers + 0.5) OVER own AS base_share,
           (current_customers + 0.5) / sum(current_customers + 0.5) OVER own AS current_share
    FROM counts WINDOW own AS (PARTITION BY feature) QUALIFY sum(current_customers) OVER own > 0
)
SELECT *, sum((current_share - base_share) * ln(current_share / base_share)) OVER (PARTITION BY feature) AS psi
FROM shares
