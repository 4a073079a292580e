-- The readings that have a rate.
-- uses: paired
SELECT * FROM paired WHERE velocity <> 0
