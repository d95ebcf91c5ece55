-- uses: attach_store_number, latest_banners
SELECT * FROM attach_store_number JOIN latest_banners USING (store_physical_location_no)
