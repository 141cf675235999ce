-- The weekday names with their ISO numbers and their neighbours.
SELECT
    isodow(day) AS number,
    upper(dayname(day)) AS name,
    upper(dayname(day - INTERVAL 1 DAY)) AS day_before,
    upper(dayname(day + INTERVAL 1 DAY)) AS day_after
FROM range(DATE '2024-01-01', DATE '2024-01-08', INTERVAL 1 DAY) AS week (day)
