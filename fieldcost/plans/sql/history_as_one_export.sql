SELECT * EXCLUDE (received_at), '' AS batch_id FROM {merge_visit_history}
