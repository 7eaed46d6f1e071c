-- needs: stg_trips
SELECT ride_id, _source_file, concat_ws(',',
           CASE WHEN ride_id IS NULL THEN 'null_ride_id' END,
           CASE WHEN started_at IS NULL THEN 'null_started_at' END,
           CASE WHEN ended_at IS NULL THEN 'null_ended_at' END,
           CASE WHEN NOT ended_at > started_at THEN 'not_after_start' END,
           CASE WHEN rideable_type NOT IN ('classic_bike', 'electric_bike')
               THEN 'bad_rideable_type' END,
           CASE WHEN member_casual NOT IN ('member', 'casual') THEN 'bad_member_casual' END
       ) AS reasons
FROM stg_trips WHERE reasons <> ''
