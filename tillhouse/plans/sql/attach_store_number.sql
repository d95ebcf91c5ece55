-- uses: outlet_stores
SELECT transaction_rk, line_no, calendar_dt, item_sk, selling_retail_amt, store_physical_location_no
FROM txn_lines LEFT JOIN outlet_stores USING (retail_outlet_location_sk)
