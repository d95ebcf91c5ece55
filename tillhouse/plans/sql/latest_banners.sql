-- The banner of each store's newest version.
SELECT store_physical_location_no, national_banner_desc
FROM store_versions
QUALIFY row_number() OVER (
    PARTITION BY store_physical_location_no
    ORDER BY valid_from_dttm DESC NULLS LAST, national_banner_desc NULLS LAST) = 1
