SELECT id, name, CAST(row_number() OVER (ORDER BY lower(strip_accents(name)), id) AS INTEGER) AS rank
FROM muscle_groups
