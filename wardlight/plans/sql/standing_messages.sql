-- The newest message about each lab result.
SELECT DISTINCT ON (observation_id) * FROM lab_feed WHERE observation_id IS NOT NULL
ORDER BY issued_at DESC, message_id DESC
