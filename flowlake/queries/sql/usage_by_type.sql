-- needs: measured_trips
SELECT ['both', 'member', 'rideable', 'all'][1 + grouping(member_type, rideable_type)] AS level,
       member_type, rideable_type, count(*) AS trips,
       count(*) / (SELECT nullif(count(*), 0) FROM measured_trips) AS share,
       avg(trip_duration_sec) AS mean_duration_sec, avg(distance_km) AS mean_distance_km
FROM measured_trips GROUP BY CUBE (member_type, rideable_type)
