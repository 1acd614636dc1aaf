-- with: stops_dim
-- In-scope stops ordered by id, numbered from 1.
SELECT CAST(row_number() OVER (ORDER BY stop_id) AS INTEGER) AS position, stop_id FROM stops_dim WHERE in_scope
