-- uses: snapshots, active_customer_backfill
WITH states AS (
    SELECT snapshot_dt, last_purchase_dt IS NOT NULL AS is_active,
           lag(last_purchase_dt) OVER own IS NOT NULL AS was_active,
           count(last_purchase_dt) OVER own AS times_active
    FROM snapshots
    LEFT JOIN (SELECT DISTINCT customer_card_id FROM active_customer_backfill) ON true
    LEFT JOIN active_customer_backfill USING (snapshot_dt, customer_card_id)
    WINDOW own AS (PARTITION BY customer_card_id ORDER BY snapshot_dt)
)
SELECT snapshot_dt, count(*) FILTER (is_active) AS active,
       count(*) FILTER (is_active AND was_active) AS retained,
       count(*) FILTER (is_active AND times_active = 1) AS first_time,
       active - retained - first_time AS reactivated,
       count(*) FILTER (was_active AND NOT is_active) AS lapsed,
       lapsed::DOUBLE / nullif(count(*) FILTER (was_active), 0) AS lapse_rate
FROM states WHERE snapshot_dt >= DATE '2019-08-15' GROUP BY snapshot_dt
