-- uses: shared_clean
-- uses: shared_product_history
SELECT batch_id, h.product_id, mfg_date, version_no, strength, container
FROM headers h
LEFT JOIN product_history v
    ON v.product_id = h.product_id AND valid_from <= mfg_date AND mfg_date < coalesce(valid_to, 'infinity')
