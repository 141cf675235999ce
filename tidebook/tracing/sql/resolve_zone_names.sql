SELECT zone, if(new_zone_name = '', zone, new_zone_name) AS zone_use
FROM zone_names
