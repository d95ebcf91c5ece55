-- uses: items
WITH RECURSIVE contents AS (
    SELECT DISTINCT transaction_rk, lvl3_id FROM txn_lines JOIN items USING (item_sk)
    WHERE selling_retail_amt > 0 AND lvl3_id IS NOT NULL
), singles AS (
    SELECT *, (SELECT count(DISTINCT transaction_rk) FROM contents) AS total,
           count(*) OVER (PARTITION BY lvl3_id) AS n
    FROM contents QUALIFY n * 200 >= total
), held AS (
    SELECT transaction_rk, [lvl3_id] AS members, n::DOUBLE / total AS chance, total FROM singles
    UNION ALL
    SELECT h.transaction_rk, list_append(members, lvl3_id), chance * n / s.total, s.total
    FROM held h JOIN singles s ON s.transaction_rk = h.transaction_rk AND lvl3_id > members[-1]
    QUALIFY count(*) OVER (PARTITION BY members, lvl3_id) * 200 >= s.total
)
SELECT array_to_string(members, ',') AS categories, len(members)::INTEGER AS set_size, count(*) AS baskets,
       count(*)::DOUBLE / total AS support, support / chance AS lift
FROM held GROUP BY members, chance, total
