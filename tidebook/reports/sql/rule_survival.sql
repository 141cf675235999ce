-- uses: record_cleaning
WITH subjects AS (
    SELECT DISTINCT regulation_id, management_category, effective_date, ineffective_date
    FROM record_cleaning
    WHERE effective_date <= DATE '2024-12-16' AND coalesce(ineffective_date > effective_date, true)
),
aged AS (
    SELECT
        *,
        (least(ineffective_date, DATE '2024-12-16') - effective_date)::INT AS age_days,
        count(*) OVER (PARTITION BY management_category ORDER BY age_days DESC) AS n_at_risk
    FROM subjects
)
SELECT
    management_category, age_days, n_at_risk,
    count(*) AS n_lapsed,
    product(1 - n_lapsed / n_at_risk) OVER (PARTITION BY management_category ORDER BY age_days)
        AS survival
FROM aged
WHERE ineffective_date <= DATE '2024-12-16'
GROUP BY management_category, age_days, n_at_risk
