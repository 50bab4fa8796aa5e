SELECT * FROM {{mail_routing}}
JOIN (SELECT DISTINCT message_id, thread_id, received_at::DATE AS received_on FROM mail_messages) USING (message_id)
