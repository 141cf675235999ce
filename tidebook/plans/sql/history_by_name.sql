-- uses: history_build
SELECT * FROM history_build
