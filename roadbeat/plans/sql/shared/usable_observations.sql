-- The observations that have a type and valid coordinates.
SELECT * FROM observations WHERE type IS NOT NULL AND abs(lat) <= 90 AND abs(lng) <= 180
