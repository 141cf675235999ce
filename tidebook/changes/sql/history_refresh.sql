-- uses: regulations_upsert AS regulations, history_build
SELECT * FROM history_build
