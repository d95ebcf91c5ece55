-- Each card key with each customer who holds it.
SELECT DISTINCT substr(customer_card_sk, 2) AS card_key, customer_card_id
FROM card_map
WHERE customer_card_sk IS NOT NULL AND customer_card_id IS NOT NULL
