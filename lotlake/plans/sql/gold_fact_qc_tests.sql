-- uses: shared_clean
SELECT * FROM test_fact
