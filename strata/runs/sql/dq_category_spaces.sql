-- uses: silver_categories
SELECT * FROM silver_categories
WHERE cat <> trim(cat, ' ') OR subcat <> trim(subcat, ' ') OR maintenance <> trim(maintenance, ' ')
