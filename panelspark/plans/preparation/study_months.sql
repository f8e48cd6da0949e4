-- The months of the study.
SELECT y::INT AS year, m::INT AS month
FROM range(2017, 2023) AS years(y), range(1, 13) AS months(m)
