-- uses: shared_product_history
SELECT * FROM product_history
