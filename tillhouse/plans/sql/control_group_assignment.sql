-- uses: customer_status
SELECT customer_card_id, stratum,
       stratum <> 'new'
           AND row_number() OVER (PARTITION BY stratum ORDER BY sha256('control:' || customer_card_id))
               <= count(*) OVER (PARTITION BY stratum) // 10 AS is_control
FROM (
    SELECT *, CASE WHEN is_new = 1 THEN 'new' WHEN is_active = 1 THEN 'active' ELSE 'inactive' END AS stratum
    FROM customer_status
)
