-- uses: orders
SELECT * FROM staged_payments
