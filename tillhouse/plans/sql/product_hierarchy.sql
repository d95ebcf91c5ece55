-- uses: settled_items
SELECT item_sk, item_no, master_article, new4 AS lvl4_id, new3 AS lvl3_id, new2 AS lvl2_id, baskets
FROM settled_items
