-- uses: history_build
SELECT
    fmp,
    count(*) AS n_rows,
    count(DISTINCT regulation_id) AS n_regulations,
    min(start_date) AS first_start,
    max(start_date) AS last_start,
    count(*) - count(end_date) AS n_open_ended
FROM history_build
GROUP BY fmp
