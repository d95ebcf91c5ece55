-- uses: outlet_stores, latest_banners
WITH sales AS (
    SELECT s.store_physical_location_no, selling_retail_amt, (
        SELECT national_banner_desc FROM store_versions v
        WHERE v.store_physical_location_no = s.store_physical_location_no
          AND valid_from_dttm <= l.transaction_tm
        ORDER BY valid_from_dttm DESC, national_banner_desc LIMIT 1) AS banner_then
    FROM txn_lines l JOIN outlet_stores s USING (retail_outlet_location_sk)
)
SELECT store_physical_location_no, banner_then, national_banner_desc AS banner_now, count(*) AS line_count,
       coalesce(sum(selling_retail_amt), 0)::DECIMAL(22, 2) AS sales_amt,
       banner_then IS DISTINCT FROM national_banner_desc AS restated
FROM sales JOIN latest_banners USING (store_physical_location_no)
GROUP BY ALL
