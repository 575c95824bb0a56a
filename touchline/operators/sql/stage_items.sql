-- uses: orders
SELECT * FROM staged_items
