-- uses: settled_items
WITH links AS (
    SELECT 'master_article' AS child_level, master_article AS child_id, lvl4_id AS parent_id, baskets AS n
    FROM settled_items
    UNION ALL SELECT 'lvl4_id', new4, lvl3_id, baskets FROM settled_items
    UNION ALL SELECT 'lvl3_id', new3, lvl2_id, baskets FROM settled_items
)
SELECT child_level, child_id, parent_id, count(*) AS item_count, sum(n)::BIGINT AS baskets,
       row_number() OVER (PARTITION BY child_level, child_id ORDER BY sum(n) DESC, parent_id) = 1 AS chosen
FROM links
WHERE child_id IS NOT NULL AND parent_id IS NOT NULL
GROUP BY child_level, child_id, parent_id
QUALIFY count(*) OVER (PARTITION BY child_level, child_id) > 1
