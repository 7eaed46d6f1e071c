-- needs: measured_trips station_codes
SELECT ride_id, trip_date, started_at_utc, ended_at_utc,
       (SELECT station_key FROM station_codes WHERE code = start_station_id) AS start_station_key,
       (SELECT station_key FROM station_codes WHERE code = end_station_id) AS end_station_key,
       start_date_key, end_date_key, start_time_key, end_time_key, member_type, rideable_type,
       trip_duration_sec, distance_km
FROM measured_trips
