-- uses: category_report
SELECT *, round(ymin * tot)::BIGINT AS n_below
FROM category_report
