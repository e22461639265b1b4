-- The first sighting of every comment that has an id.
SELECT * FROM raw_comments
WHERE id <> ''
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1
