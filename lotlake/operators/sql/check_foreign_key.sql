SELECT batch_id, event_type, event_time, equipment_id, source_file,
    equipment_id IS NULL OR EXISTS (FROM dim_equipment_raw d WHERE d.equipment_id = e.equipment_id) AS is_good
FROM fact_events_src_raw e
