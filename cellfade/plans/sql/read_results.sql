-- uses: sort_by_key
SELECT unnest(['csv', 'text']) AS format, dimension, key, avg_velocity FROM sort_by_key
