-- uses: shared_clean
SELECT * FROM sites
