-- uses: shared_clean
SELECT * FROM products
