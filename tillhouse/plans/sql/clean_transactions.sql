-- uses: cleaned_lines
SELECT * FROM cleaned_lines WHERE calendar_dt BETWEEN DATE '2019-05-09' AND DATE '2021-07-29'
