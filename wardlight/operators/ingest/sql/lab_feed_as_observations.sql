SELECT * EXCLUDE (message_id, source_site, issued_at, received_at) FROM lab_feed
