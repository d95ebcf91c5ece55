-- The member lines with a positive amount, with the levels that the product feed gives them.
-- uses: member_lines, items
SELECT * FROM member_lines LEFT JOIN items USING (item_sk) WHERE selling_retail_amt > 0
