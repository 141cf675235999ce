-- uses: regulations_upsert AS regulations, category_shares
SELECT * EXCLUDE (labels) FROM category_shares
