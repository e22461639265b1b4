-- The last write of every id.
SELECT * FROM master_log QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
