SELECT
    changed_at::DATE AS change_day,
    op,
    count(*) AS n_changes,
    count(DISTINCT regulation_id) AS n_records,
    count(*) FILTER (delay > 3600) AS n_late,
    max(delay) AS max_delay_seconds
FROM (
    SELECT DISTINCT *, floor((epoch_us(received_at) - epoch_us(changed_at)) / 1e6)::BIGINT AS delay
    FROM regulation_changes
)
GROUP BY ALL
