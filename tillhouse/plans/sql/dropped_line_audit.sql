-- uses: card_holders, ad_week_calendar, outlet_stores
SELECT date_trunc('month', load_dt)::DATE AS load_month, outcome, count(*) AS line_count,
       coalesce(sum(selling_retail_amt), 0)::DECIMAL(22, 2) AS sales_amt
FROM (
    SELECT *, CASE
        WHEN calendar_dt IS NULL THEN 'no_date'
        WHEN calendar_dt NOT BETWEEN DATE '2019-05-09' AND DATE '2021-07-29' THEN 'outside_window'
        WHEN coalesce(customer_sk, 1) IN (1, -1) THEN 'anonymous'
        WHEN (customer_card_sk IN (SELECT card_key FROM card_holders)) IS NOT TRUE THEN 'no_customer'
        WHEN calendar_dt NOT IN (SELECT calendar_dt FROM ad_week_calendar) THEN 'no_calendar'
        WHEN (retail_outlet_location_sk IN (SELECT retail_outlet_location_sk FROM outlet_stores))
            IS NOT TRUE THEN 'no_store'
        ELSE 'kept' END AS outcome
    FROM txn_lines
)
GROUP BY ALL
