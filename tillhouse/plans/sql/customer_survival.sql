-- uses: active_spells
WITH ends AS (
    SELECT lapsed, (if(lapsed, last_dt + 84, DATE '2021-07-29') - first_dt) // 7 AS duration
    FROM active_spells WHERE spell_no = 1
), weekly AS (
    SELECT n::INTEGER AS week_no, count(*) AS at_risk, count(*) FILTER (duration = n AND lapsed) AS lapses,
           count(*) FILTER (duration = n AND NOT lapsed) AS censored
    FROM range(200) numbers(n) JOIN ends ON duration >= n GROUP BY n
)
SELECT *, product(1 - lapses::DOUBLE / at_risk) OVER (ORDER BY week_no) AS survival FROM weekly
