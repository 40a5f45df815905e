SELECT * FROM observations ANTI JOIN lab_feed USING (observation_id)
UNION ALL
SELECT * EXCLUDE (message_id, source_site, issued_at, received_at)
FROM {standing_messages} WHERE status IS DISTINCT FROM 'entered-in-error'
