WITH messages AS {{received_messages}}
SELECT message_id, thread_id, received_on,
       (SELECT min(s.received_on) FROM messages s
        WHERE s.thread_id = m.thread_id AND s.received_on >= m.received_on
          AND s.status IN ('fresh', 'late', 'stale', 'unknown_report')) AS removed_on
FROM messages m
