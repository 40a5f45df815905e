SELECT * EXCLUDE (line_id, source_site, received_at, entry_index) FROM {delivered_conditions}
