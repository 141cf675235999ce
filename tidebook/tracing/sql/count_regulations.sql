-- uses: category_shares
SELECT fmp, sector_use, management_category, nrecs
FROM category_shares
