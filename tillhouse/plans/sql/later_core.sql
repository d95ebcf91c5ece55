-- The core table of the run a quarter later.
-- uses: enriched_lines
SELECT * FROM enriched_lines WHERE calendar_dt BETWEEN DATE '2019-08-08' AND DATE '2021-10-28'
