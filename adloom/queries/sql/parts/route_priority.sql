list_position(['cm', 'top', 'dv_append', 'dv', 'floodlight'], $1)
