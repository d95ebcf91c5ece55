-- The 104 weekly snapshots of a cold start.
SELECT DATE '2021-07-29' - 7 * age::INTEGER AS snapshot_dt FROM range(104) ages(age)
