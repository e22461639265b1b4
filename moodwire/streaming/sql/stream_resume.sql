SELECT * FROM raw_comments
