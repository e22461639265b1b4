SELECT * EXCLUDE (seq) FROM $current_comments WHERE topic = 'رياضة'
