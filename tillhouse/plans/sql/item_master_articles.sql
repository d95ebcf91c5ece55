-- uses: products_in_region
SELECT item_sk, item_no,
       coalesce((SELECT min(master_article) FROM price_family f WHERE f.item_no = p.item_no), item_no)
           AS master_article
FROM products_in_region p
