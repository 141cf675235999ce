-- uses: edited_records AS regulations, history_build
SELECT * FROM history_build
