-- The region's items with their own levels and, as new4, new3 and new2, the settled ones.
-- uses: products_in_region, item_master_articles, item_basket_counts
WITH own AS (
    SELECT p.*, master_article, baskets
    FROM products_in_region p JOIN item_master_articles USING (item_sk) JOIN item_basket_counts USING (item_sk)
), step4 AS (
    SELECT *, if(master_article IS NULL, lvl4_id, (
        SELECT o.lvl4_id FROM own o WHERE o.master_article = i.master_article AND o.lvl4_id IS NOT NULL
        GROUP BY o.lvl4_id ORDER BY sum(o.baskets) DESC, o.lvl4_id LIMIT 1)) AS new4
    FROM own i
), step3 AS (
    SELECT *, if(new4 IS NULL, lvl3_id, (
        SELECT o.lvl3_id FROM step4 o WHERE o.new4 = i.new4 AND o.lvl3_id IS NOT NULL
        GROUP BY o.lvl3_id ORDER BY sum(o.baskets) DESC, o.lvl3_id LIMIT 1)) AS new3
    FROM step4 i
)
SELECT *, if(new3 IS NULL, lvl2_id, (
    SELECT o.lvl2_id FROM step3 o WHERE o.new3 = i.new3 AND o.lvl2_id IS NOT NULL
    GROUP BY o.lvl2_id ORDER BY sum(o.baskets) DESC, o.lvl2_id LIMIT 1)) AS new2
FROM step3 i
