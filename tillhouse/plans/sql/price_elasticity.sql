-- uses: article_weeks
SELECT item_no, count(*) AS "weeks", min(price) AS min_price, max(price) AS max_price,
       regr_slope(ln(units), ln(price)) AS elasticity, regr_intercept(ln(units), ln(price)) AS intercept
FROM (SELECT *, amount::DOUBLE / units::DOUBLE AS price FROM article_weeks)
GROUP BY item_no HAVING count(*) >= 10 AND round(max_price / min_price, 12) > 1.01
