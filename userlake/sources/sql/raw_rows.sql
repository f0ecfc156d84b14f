SELECT * REPLACE (
    make_timestamp(epoch_us(fetched_at)) AS fetched_at, make_timestamp(epoch_us(arrived_at)) AS arrived_at
)
FROM raw_users
