-- Every bronze trip with its UTC times and its rank among the copies of its ride.
SELECT ride_id, rideable_type,
       started_at, timezone('UTC', timezone('America/New_York', started_at)) AS started_at_utc,
       ended_at, timezone('UTC', timezone('America/New_York', ended_at)) AS ended_at_utc,
       start_station_name, start_station_id, end_station_name, end_station_id,
       start_lat, start_lng, end_lat, end_lng, member_casual, _source_file, _ingested_at, _batch_id,
       row_number() OVER (
           PARTITION BY ride_id
           ORDER BY _ingested_at DESC, rideable_type DESC, started_at DESC, ended_at DESC,
                    start_station_name DESC, start_station_id DESC, end_station_name DESC,
                    end_station_id DESC, start_lat DESC, start_lng DESC, end_lat DESC, end_lng DESC,
                    member_casual DESC, _source_file DESC, _batch_id DESC
       ) AS copy
FROM bronze_trips
