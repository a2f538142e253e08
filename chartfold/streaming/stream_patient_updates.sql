SELECT * EXCLUDE (deleted) FROM last_messages WHERE NOT deleted
