SELECT zone_id, city, lat, lon, timezone FROM zones
