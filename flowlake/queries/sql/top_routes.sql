-- needs: measured_trips
SELECT row_number() OVER (ORDER BY count(*) DESC, start_station_id, end_station_id)::INT AS place,
       start_station_id, end_station_id, count(*) AS trips,
       median(trip_duration_sec) AS median_duration_sec, avg(distance_km) AS mean_distance_km
FROM measured_trips WHERE start_station_id <> '' AND end_station_id <> ''
GROUP BY start_station_id, end_station_id QUALIFY place <= 100
