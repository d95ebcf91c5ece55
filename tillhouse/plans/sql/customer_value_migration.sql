-- uses: core_transactions
WITH worth AS (
    SELECT coalesce(sum(e2e_margin) FILTER (calendar_dt < DATE '2020-07-31'), 0) AS earlier,
           coalesce(sum(e2e_margin) FILTER (calendar_dt >= DATE '2020-07-31'), 0) AS later
    FROM core_transactions WHERE calendar_dt >= DATE '2019-08-02' GROUP BY customer_card_id
), placed AS (
    SELECT *, (1 + 5 * (rank() OVER (ORDER BY earlier DESC) - 1) // count(*) OVER ())::INTEGER AS prior_quintile,
           (1 + 5 * (rank() OVER (ORDER BY later DESC) - 1) // count(*) OVER ())::INTEGER AS quintile
    FROM worth
)
SELECT prior_quintile, quintile, count(*) AS customers, sum(earlier)::DECIMAL(30, 7) AS prior_margin_amt,
       sum(later)::DECIMAL(30, 7) AS margin_amt,
       count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY prior_quintile) AS share_of_prior_quintile
FROM placed GROUP BY prior_quintile, quintile
