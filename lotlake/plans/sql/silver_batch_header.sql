-- uses: shared_clean
SELECT * FROM headers
