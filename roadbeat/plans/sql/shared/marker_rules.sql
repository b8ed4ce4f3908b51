-- The marker category of every stored or observed pair of type and label.
SELECT type, label,
    CASE
        WHEN type IN ('HAZARD', 'ROAD_CLOSED') AND string_split(label, '_')[-1] = 'CONSTRUCTION' THEN 'construction'
        WHEN type IN ('POLICE', 'ACCIDENT', 'CHIT_CHAT', 'HAZARD', 'ROAD_CLOSED') THEN lower(type)
        WHEN type = 'MISC' THEN 'hazard'
        WHEN type = 'JAM' AND label = 'JAM_HEAVY_TRAFFIC' THEN 'jam_heavy'
        WHEN type = 'JAM' AND label = 'JAM_STAND_STILL_TRAFFIC' THEN 'jam_stand_still'
        WHEN type = 'JAM' THEN 'jam_moderate'
    END AS category
FROM (
    SELECT type, coalesce(nullif(subtype, ''), type) AS label FROM stored_alerts
    UNION
    SELECT type, coalesce(nullif(subtype, ''), type) FROM observations
)
