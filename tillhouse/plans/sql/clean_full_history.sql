-- uses: card_holders, ad_week_calendar, product_hierarchy
SELECT l.*, customer_card_id, year_wk, ad_week_start_date, item_no, master_article, lvl4_id, lvl3_id, lvl2_id
FROM txn_lines l
JOIN card_holders ON card_key = customer_card_sk
JOIN ad_week_calendar USING (calendar_dt)
LEFT JOIN product_hierarchy USING (item_sk)
WHERE customer_sk NOT IN (1, -1)
