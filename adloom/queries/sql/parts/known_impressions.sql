SELECT * FROM {{events}} WHERE event_type = 'impression' AND user_id IS NOT NULL
