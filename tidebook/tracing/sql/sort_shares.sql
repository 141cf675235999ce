-- uses: category_shares
SELECT *
FROM category_shares
ORDER BY fmp NULLS LAST, sector_use NULLS LAST, management_category NULLS LAST
