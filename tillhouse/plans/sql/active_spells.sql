-- uses: member_lines
WITH visits AS (
    SELECT customer_card_id, calendar_dt, sum(selling_retail_amt) AS amount,
           calendar_dt - lag(calendar_dt) OVER (PARTITION BY customer_card_id ORDER BY calendar_dt) AS gap
    FROM member_lines WHERE selling_retail_amt > 0 GROUP BY customer_card_id, calendar_dt
), numbered AS (
    SELECT *, sum(if(gap <= 84, 0, 1)) OVER (PARTITION BY customer_card_id ORDER BY calendar_dt) AS n
    FROM visits
)
SELECT customer_card_id, n::INTEGER AS spell_no, min(calendar_dt) AS first_dt, max(calendar_dt) AS last_dt,
       count(*) AS purchase_days, sum(amount)::DECIMAL(22, 2) AS spend_amt,
       first(gap ORDER BY calendar_dt)::INTEGER AS days_away, last_dt <= DATE '2021-05-06' AS lapsed
FROM numbered GROUP BY customer_card_id, n
