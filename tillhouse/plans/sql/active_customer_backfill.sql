-- uses: snapshots, core_transactions
SELECT snapshot_dt, customer_card_id, max(calendar_dt) AS last_purchase_dt
FROM snapshots JOIN core_transactions ON calendar_dt > snapshot_dt - 84 AND calendar_dt <= snapshot_dt
WHERE selling_retail_amt > 0
GROUP BY ALL
