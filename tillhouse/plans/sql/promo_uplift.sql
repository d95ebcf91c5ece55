-- uses: article_weeks
SELECT item_no, count(*) FILTER (promoted) AS promo_weeks, count(*) FILTER (NOT promoted) AS regular_weeks,
       (avg(units) FILTER (promoted))::DOUBLE AS promo_units,
       (avg(units) FILTER (NOT promoted))::DOUBLE AS regular_units,
       promo_units / regular_units AS uplift,
       (avg(margin) FILTER (promoted))::DOUBLE AS promo_margin,
       (avg(margin) FILTER (NOT promoted))::DOUBLE AS regular_margin
FROM article_weeks GROUP BY item_no HAVING promo_weeks > 0 AND regular_weeks > 0
