-- uses: shared_clean
SELECT * FROM clean_tests
