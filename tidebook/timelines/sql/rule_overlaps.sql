-- uses: rule_periods
SELECT unnest(p.series), p.regulation_id, p.start_date, p.end_date, count(*) - 1 AS n_overlaps
FROM rule_periods AS p
JOIN rule_periods AS other
    ON other.series = p.series AND other.start_date <= p.last_day AND p.start_date <= other.last_day
GROUP BY p.series, p.regulation_id, p.start_date, p.end_date
HAVING n_overlaps > 0
