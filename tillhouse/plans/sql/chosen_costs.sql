-- The cheapest row of each cost key.
SELECT year_wk, item_no, national_banner_desc, net_price, e2e_margin AS unit_margin
FROM item_costs
QUALIFY row_number() OVER (
    PARTITION BY year_wk, item_no, national_banner_desc
    ORDER BY net_price NULLS LAST, e2e_margin NULLS LAST) = 1
