-- uses: card_holders
WITH RECURSIVE reach AS (
    SELECT DISTINCT customer_card_id, customer_card_id AS reached FROM card_map
    WHERE customer_card_id IS NOT NULL
    UNION
    SELECT r.customer_card_id, b.customer_card_id
    FROM reach r
    JOIN card_holders a ON a.customer_card_id = r.reached
    JOIN card_holders b ON b.card_key = a.card_key
), members AS (
    SELECT customer_card_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL
), totals AS (
    SELECT group_id, count(DISTINCT card_key) AS cards, sum(selling_retail_amt) AS amount
    FROM (SELECT DISTINCT group_id, card_key FROM members JOIN card_holders USING (customer_card_id))
    LEFT JOIN (SELECT * FROM txn_lines WHERE customer_sk NOT IN (1, -1)) ON customer_card_sk = card_key
    GROUP BY group_id
)
SELECT m.*, coalesce(cards, 0) AS group_cards, coalesce(amount, 0)::DECIMAL(22, 2) AS group_sales_amt
FROM members m LEFT JOIN totals USING (group_id)
