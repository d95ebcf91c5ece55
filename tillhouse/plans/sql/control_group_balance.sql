-- uses: control_group_assignment, customer_value_features
WITH arms AS (
    SELECT stratum, is_control, count(*) AS n, avg(margin_52w::DOUBLE) AS mean,
           var_samp(margin_52w::DOUBLE) AS variance
    FROM control_group_assignment JOIN customer_value_features USING (customer_card_id) GROUP BY ALL
)
SELECT t.stratum, t.n AS treated, c.n AS controls, t.mean AS treated_margin, c.mean AS control_margin,
       t.mean - c.mean AS difference, sqrt(t.variance / t.n + c.variance / c.n) AS standard_error
FROM arms t JOIN arms c ON c.stratum = t.stratum AND c.is_control AND NOT t.is_control
