-- The month names of the reports, with their numbers.
SELECT strftime(make_date(2000, n, 1), '%b') AS name, n::INT AS number
FROM range(1, 13) AS numbers(n)
