-- The window's lines of identified customers, once per holder of the card.
-- uses: card_holders
SELECT l.*, customer_card_id
FROM txn_lines l JOIN card_holders ON card_key = customer_card_sk
WHERE customer_sk NOT IN (1, -1) AND calendar_dt BETWEEN DATE '2019-05-09' AND DATE '2021-07-29'
