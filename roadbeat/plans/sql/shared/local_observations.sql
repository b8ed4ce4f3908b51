-- The usable observations of known cities, with their local date.
SELECT o.*, make_timestamp((seen_at + utc_offset_s) * 1000000)::DATE AS date
FROM usable_observations o JOIN cities USING (city)
