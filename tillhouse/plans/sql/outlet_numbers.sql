-- Every spelling of an outlet key that is a 32-bit integer.
SELECT retail_outlet_location_sk, try_cast(retail_outlet_location_sk AS INTEGER) AS outlet_no
FROM (SELECT retail_outlet_location_sk FROM txn_lines
      UNION SELECT retail_outlet_location_sk FROM store_versions)
WHERE regexp_full_match(retail_outlet_location_sk, '\s*[+-]?[0-9]+\s*')
