SELECT 'Africa/Johannesburg' AS zone_name, false AS last_arrival_wins, 30 AS plant_shift
