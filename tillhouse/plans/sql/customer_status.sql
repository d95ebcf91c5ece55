-- uses: in_scope_customers, new_customer_flag, active_customers
SELECT customer_card_id, in_scope, is_new, coalesce(is_active, 0) AS is_active
FROM in_scope_customers
JOIN new_customer_flag USING (customer_card_id)
LEFT JOIN active_customers USING (customer_card_id)
