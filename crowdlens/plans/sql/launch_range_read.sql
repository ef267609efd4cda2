-- Raw rows launched from 2021-03-15 to 2022-03-14 inclusive (the registered job's range).
SELECT * FROM raw_campaigns WHERE launched_date BETWEEN DATE '2021-03-15' AND DATE '2022-03-14'
