-- Each item once.
SELECT DISTINCT item_sk, item_no, item_uom_cd, lvl4_id, lvl3_id, lvl2_id FROM product_master
