-- uses: enriched_lines
SELECT * FROM enriched_lines WHERE calendar_dt BETWEEN DATE '2019-05-09' AND DATE '2021-07-29'
