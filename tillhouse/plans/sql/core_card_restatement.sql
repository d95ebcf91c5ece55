-- uses: card_holders, card_map_upsert, ad_week_calendar, items, outlet_stores, latest_banners, chosen_costs
WITH pairs AS (
    SELECT card_key, customer_card_id, bool_or(NOT is_new) AS was, bool_or(is_new) AS stays
    FROM (SELECT card_key, customer_card_id, false AS is_new FROM card_holders
          UNION ALL SELECT card_key, customer_card_id, true FROM card_map_upsert)
    GROUP BY card_key, customer_card_id
), either AS (
    SELECT customer_card_id, was, stays, transaction_rk, line_no,
           unit_margin::DECIMAL(20, 4) * if(item_uom_cd = 'KG', item_weight, item_qty) AS margin
    FROM txn_lines
    JOIN pairs ON card_key = customer_card_sk
    JOIN ad_week_calendar USING (calendar_dt)
    JOIN outlet_stores USING (retail_outlet_location_sk)
    JOIN latest_banners USING (store_physical_location_no)
    LEFT JOIN items USING (item_sk)
    LEFT JOIN chosen_costs USING (year_wk, item_no, national_banner_desc)
    WHERE customer_sk NOT IN (1, -1) AND calendar_dt BETWEEN DATE '2019-05-09' AND DATE '2021-07-29'
)
SELECT customer_card_id, count(*) FILTER (was) AS rows_before, count(*) FILTER (NOT stays) AS rows_removed,
       count(*) FILTER (NOT was) AS rows_added, count(*) FILTER (stays) AS rows_after,
       count(DISTINCT (transaction_rk, line_no)) FILTER (stays) AS lines_after,
       coalesce(sum(margin) FILTER (was), 0)::DECIMAL(30, 7) AS margin_before,
       coalesce(sum(margin) FILTER (stays), 0)::DECIMAL(30, 7) AS margin_after
FROM either GROUP BY customer_card_id
