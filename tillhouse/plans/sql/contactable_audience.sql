-- uses: customer_status
WITH latest AS (
    SELECT *, upper(trim(channel_cd, ' ')) AS channel FROM contact_channels
    WHERE channel_cd IS NOT NULL AND updated_dttm < TIMESTAMP '2021-07-30'
    QUALIFY rank() OVER (PARTITION BY customer_card_id, channel ORDER BY updated_dttm DESC) = 1
)
SELECT customer_card_id, channel, updated_dttm AS consent_dttm, is_new
FROM latest JOIN customer_status USING (customer_card_id)
WHERE is_active = 1
GROUP BY customer_card_id, channel, updated_dttm, is_new
HAVING count(*) FILTER (opt_in_ind IN ('Y', 'y')) = count(*)
