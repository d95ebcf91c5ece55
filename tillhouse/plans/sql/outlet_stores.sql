-- The stores that each spelling of an outlet key refers to.
-- uses: outlet_versions
SELECT DISTINCT retail_outlet_location_sk, store_physical_location_no
FROM outlet_versions
WHERE store_physical_location_no IS NOT NULL
