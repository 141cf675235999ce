-- uses: history_build
SELECT
    fmp, sector_use, management_category,
    month::DATE AS month_start,
    count(DISTINCT regulation_id) AS n_regulations
FROM history_build
JOIN generate_series(DATE '1982-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) AS months (month)
    ON month::DATE BETWEEN start_date AND coalesce(end_date, 'infinity')
WHERE reg_removed = 0 AND regulation_id IS NOT NULL
GROUP BY ALL
