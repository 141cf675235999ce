-- uses: category_shares
SELECT *
FROM category_shares
