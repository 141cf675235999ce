-- uses: regulations_upsert AS regulations, value_periods
SELECT * FROM value_periods
