SELECT * FROM $topic_summary
