-- uses: customer_status, later_core
WITH later AS (
    SELECT customer_card_id, bool_and(calendar_dt >= DATE '2021-09-02')::INTEGER AS is_new,
           bool_or(selling_retail_amt > 0 AND calendar_dt >= DATE '2021-08-05')::INTEGER AS is_active
    FROM later_core GROUP BY customer_card_id
    HAVING bool_or(selling_retail_amt > 0 AND calendar_dt >= DATE '2019-10-31')
)
SELECT customer_card_id,
       CASE WHEN o.customer_card_id IS NULL THEN 'insert'
            WHEN n.customer_card_id IS NULL THEN 'delete'
            WHEN o.is_new = n.is_new AND o.is_active = n.is_active THEN 'same'
            ELSE 'update' END AS change_type,
       o.is_new AS old_is_new, o.is_active AS old_is_active, n.is_new, n.is_active
FROM customer_status o FULL JOIN later n USING (customer_card_id)
