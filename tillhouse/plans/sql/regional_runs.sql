-- uses: outlet_versions, outlet_stores, card_holders, regional_calendars, items, latest_banners, chosen_costs
WITH regions AS (
    SELECT unnest(['atlantic', 'ontario', 'quebec', 'west']) AS region
), feeds AS (
    SELECT l.*, coalesce(first_region, 'atlantic') AS region
    FROM txn_lines l LEFT JOIN (
        SELECT retail_outlet_location_sk, min(region) AS first_region
        FROM outlet_versions JOIN regions ON region = lower(region_desc) GROUP BY ALL
    ) USING (retail_outlet_location_sk)
), customers AS (
    SELECT region, customer_card_id, count(*) AS n, min(calendar_dt) AS first_dt,
           max(calendar_dt) FILTER (selling_retail_amt > 0) AS last_dt,
           sum(unit_margin::DECIMAL(20, 4) * if(item_uom_cd = 'KG', item_weight, item_qty)) AS margin
    FROM feeds
    JOIN card_holders ON card_key = customer_card_sk
    JOIN regional_calendars USING (region, calendar_dt)
    JOIN outlet_stores USING (retail_outlet_location_sk)
    JOIN latest_banners USING (store_physical_location_no)
    LEFT JOIN items USING (item_sk)
    LEFT JOIN chosen_costs USING (year_wk, item_no, national_banner_desc)
    WHERE customer_sk NOT IN (1, -1) AND calendar_dt BETWEEN DATE '2019-05-09' AND DATE '2021-07-29'
    GROUP BY ALL
)
SELECT r.region, (SELECT count(*) FROM feeds f WHERE f.region = r.region) AS feed_lines,
       coalesce(sum(n), 0)::BIGINT AS core_rows,
       coalesce(sum(margin), 0)::DECIMAL(30, 7) AS margin_amt,
       count(*) FILTER (last_dt >= DATE '2019-08-01') AS in_scope_customers,
       count(*) FILTER (last_dt >= DATE '2019-08-01' AND first_dt >= DATE '2021-06-03') AS new_customers,
       count(*) FILTER (last_dt >= DATE '2021-05-06') AS active_customers
FROM regions r LEFT JOIN customers c ON c.region = r.region
GROUP BY r.region
