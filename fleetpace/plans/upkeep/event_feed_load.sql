SELECT * EXCLUDE (sent_at) FROM feed_lines
