-- uses: sort_by_key
SELECT * FROM sort_by_key
