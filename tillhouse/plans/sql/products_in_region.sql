SELECT DISTINCT item_sk, item_no, lvl4_id, lvl3_id, lvl2_id
FROM product_master
WHERE region_cd IN (SELECT region_cd FROM store_versions WHERE lower(region_desc) = 'atlantic')
