-- uses: core_transactions, chosen_costs
SELECT year_wk, national_banner_desc, count(*) AS row_count,
       count(*) FILTER (e2e_margin IS NULL AND t.item_no IS NULL) AS no_article_rows,
       count(*) FILTER (e2e_margin IS NULL AND t.item_no IS NOT NULL AND c.item_no IS NULL) AS no_cost_rows,
       count(*) FILTER (e2e_margin IS NULL AND c.item_no IS NOT NULL) AS no_value_rows,
       sum(greatest(selling_retail_amt, 0))::DECIMAL(22, 2) AS gross_amt,
       sum(if(e2e_margin IS NULL, 0, greatest(selling_retail_amt, 0)))::DECIMAL(22, 2) AS covered_amt,
       covered_amt::DOUBLE / nullif(gross_amt, 0)::DOUBLE AS coverage
FROM core_transactions t LEFT JOIN chosen_costs c USING (year_wk, item_no, national_banner_desc)
GROUP BY year_wk, national_banner_desc
