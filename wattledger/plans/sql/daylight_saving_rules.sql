SELECT 'America/Denver' AS zone_name, true AS last_arrival_wins, 30 AS plant_shift
