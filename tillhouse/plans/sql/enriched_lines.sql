-- The rows of the core table, for all dates.
-- uses: cleaned_lines, outlet_stores, latest_banners, chosen_costs
SELECT l.*, store_physical_location_no, national_banner_desc,
       CASE WHEN item_uom_cd = 'KG' THEN 'KG' ELSE 'UNIT' END AS price_units,
       net_price,
       (unit_margin::DECIMAL(20, 4)
        * CASE WHEN item_uom_cd = 'KG' THEN item_weight ELSE item_qty END)::DECIMAL(20, 7) AS e2e_margin
FROM cleaned_lines l
JOIN outlet_stores USING (retail_outlet_location_sk)
JOIN latest_banners USING (store_physical_location_no)
LEFT JOIN chosen_costs USING (year_wk, item_no, national_banner_desc)
