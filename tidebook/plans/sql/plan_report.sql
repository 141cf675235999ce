-- uses: category_report
SELECT * FROM category_report WHERE fmp = 'LEDGE FISH OF THE KORVATH GULF'
