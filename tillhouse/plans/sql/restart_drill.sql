-- uses: ad_week_calendar, core_transactions, product_hierarchy, customer_status, active_customer_backfill
SELECT 'ad_week_calendar' AS dataset, count(*) AS row_count, count(DISTINCT year_wk) AS key_count
FROM ad_week_calendar
UNION ALL SELECT 'core_transactions', count(*), count(DISTINCT customer_card_id) FROM core_transactions
UNION ALL SELECT 'product_hierarchy', count(*), count(DISTINCT master_article) FROM product_hierarchy
UNION ALL SELECT 'customer_status', count(*), count(DISTINCT customer_card_id) FROM customer_status
UNION ALL SELECT 'active_customer_backfill', count(*), count(DISTINCT customer_card_id)
FROM active_customer_backfill
