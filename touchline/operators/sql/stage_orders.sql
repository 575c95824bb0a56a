-- uses: orders
SELECT * FROM staged_orders
