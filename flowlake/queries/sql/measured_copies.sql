-- needs: trip_copies
SELECT *, started_at_utc::DATE AS trip_date, member_casual AS member_type,
       strftime(started_at_utc, '%Y%m%d')::INT AS start_date_key,
       strftime(ended_at_utc, '%Y%m%d')::INT AS end_date_key,
       hour(started_at_utc) AS start_time_key, hour(ended_at_utc) AS end_time_key,
       (floor(epoch(ended_at_utc)) - floor(epoch(started_at_utc)))::BIGINT AS trip_duration_sec,
       12742 * asin(sqrt(
           sin(radians(end_lat - start_lat) / 2) ** 2
           + cos(radians(start_lat)) * cos(radians(end_lat))
               * sin(radians(end_lng - start_lng) / 2) ** 2
       )) AS distance_km
FROM trip_copies
