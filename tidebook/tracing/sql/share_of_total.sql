-- uses: category_shares
SELECT * EXCLUDE (labels)
FROM category_shares
