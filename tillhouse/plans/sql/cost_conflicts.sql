SELECT year_wk, item_no, national_banner_desc, count(*) AS row_count,
       count(DISTINCT (net_price, e2e_margin)) AS variants,
       first(net_price ORDER BY net_price, e2e_margin) AS chosen_net_price,
       first(e2e_margin ORDER BY net_price, e2e_margin) AS chosen_margin,
       min(e2e_margin) AS min_margin, max(e2e_margin) AS max_margin
FROM item_costs
WHERE year_wk IS NOT NULL AND item_no IS NOT NULL AND national_banner_desc IS NOT NULL
GROUP BY ALL HAVING variants > 1
