WITH RECURSIVE pointers AS (
    SELECT item_no AS article, min(master_article) AS master FROM price_family
    GROUP BY item_no HAVING master <> item_no
), walks AS (
    SELECT DISTINCT item_no, [item_no] AS visited FROM product_master WHERE item_no IS NOT NULL
    UNION ALL
    SELECT item_no, list_append(visited, master) FROM walks JOIN pointers ON article = visited[-1]
    WHERE NOT list_contains(visited, master)
), rooted AS (
    SELECT item_no, visited, master IS NOT NULL AS via_circle,
           if(via_circle, list_min(visited[list_position(visited, master):]), visited[-1]) AS root_article
    FROM (SELECT item_no, arg_max(visited, len(visited)) AS visited FROM walks GROUP BY item_no)
    LEFT JOIN pointers ON article = visited[-1]
)
SELECT item_no, root_article, (list_position(visited, root_article) - 1)::INTEGER AS hops, via_circle,
       count(*) OVER (PARTITION BY root_article) AS family_size
FROM rooted
