-- uses: standing_periods
SELECT unnest(series), * EXCLUDE (series) FROM standing_periods
