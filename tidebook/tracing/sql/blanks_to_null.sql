-- uses: export_without_blanks
SELECT * FROM export_without_blanks
