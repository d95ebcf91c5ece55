-- uses: core_transactions, chosen_costs
SELECT s.year_wk, s.item_no, s.national_banner_desc, row_count, c.year_wk AS cost_year_wk, unit_margin,
       (unit_margin * units)::DECIMAL(30, 7) AS margin_amt
FROM (
    SELECT year_wk, item_no, national_banner_desc, count(*) AS row_count,
           sum(coalesce(if(price_units = 'KG', item_weight, item_qty), 0)) AS units
    FROM core_transactions WHERE item_no IS NOT NULL AND national_banner_desc IS NOT NULL GROUP BY ALL
) s ASOF LEFT JOIN (SELECT * FROM chosen_costs WHERE unit_margin IS NOT NULL) c
    ON s.item_no = c.item_no AND s.national_banner_desc = c.national_banner_desc AND s.year_wk >= c.year_wk
