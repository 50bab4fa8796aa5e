WITH log AS {{events}}
SELECT * EXCLUDE (date) FROM {{last_touches: log}}
