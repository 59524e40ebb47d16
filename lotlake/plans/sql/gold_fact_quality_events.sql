-- uses: shared_clean
SELECT * FROM event_fact
