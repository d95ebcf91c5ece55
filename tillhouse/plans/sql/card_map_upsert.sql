-- uses: card_holders, reachable_csv_load
WITH winners AS (
    SELECT substr(customer_card_sk, 2) AS card_key, customer_card_id, listed_dt
    FROM reachable_csv_load WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY card_key ORDER BY listed_dt DESC, file_name DESC, line_no DESC) = 1
)
SELECT card_key, customer_card_id,
       CASE WHEN EXISTS (FROM card_holders h
                         WHERE h.card_key = w.card_key AND h.customer_card_id = w.customer_card_id)
                THEN 'confirmed'
            WHEN card_key IN (SELECT card_key FROM card_holders) THEN 'reassigned'
            ELSE 'inserted' END AS origin,
       listed_dt
FROM winners w
UNION ALL
SELECT card_key, customer_card_id, 'kept', NULL FROM card_holders ANTI JOIN winners USING (card_key)
