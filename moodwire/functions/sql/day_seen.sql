-- The UTC date of the column "created_at".
CAST(make_timestamp(epoch_us(created_at)) AS DATE)
