-- uses: shared_clean
SELECT * FROM machines
