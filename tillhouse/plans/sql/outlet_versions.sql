-- The store versions that each spelling of an outlet key refers to.
-- uses: outlet_numbers
SELECT spelling.retail_outlet_location_sk, v.store_physical_location_no, v.region_desc
FROM store_versions v
JOIN outlet_numbers own USING (retail_outlet_location_sk)
JOIN outlet_numbers spelling ON spelling.outlet_no = own.outlet_no
