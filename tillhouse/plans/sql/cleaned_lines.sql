-- Member lines of all dates with customer, ad week and product.
-- uses: card_holders, ad_week_calendar, items
SELECT l.* EXCLUDE (line_no, load_dt), customer_card_id, c.* EXCLUDE (calendar_dt), i.* EXCLUDE (item_sk)
FROM txn_lines l
JOIN card_holders ON card_key = customer_card_sk
JOIN ad_week_calendar c ON c.calendar_dt = l.calendar_dt
LEFT JOIN items i ON i.item_sk = l.item_sk
WHERE customer_sk NOT IN (1, -1)
