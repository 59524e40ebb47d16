-- uses: shared_clean
SELECT * FROM daily_oos
