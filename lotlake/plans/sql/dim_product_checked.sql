-- uses: shared_clean
SELECT m.product_id, product_name, dosage_form, strength, container, a.product_id IS NOT NULL AS has_attributes
FROM masters_checked m
LEFT JOIN attributes_checked a ON a.product_id = m.product_id AND a._dq_reason IS NULL
WHERE m._dq_reason IS NULL
