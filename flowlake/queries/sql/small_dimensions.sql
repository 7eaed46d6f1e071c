-- needs: stg_trips
SELECT 'dim_member_type' AS dimension, member_casual AS dim_value, NULL AS period_of_day
FROM stg_trips
UNION SELECT 'dim_rideable_type', rideable_type, NULL FROM stg_trips
UNION SELECT 'dim_time', h::VARCHAR,
             CASE WHEN h < 5 OR h = 23 THEN 'madrugada' WHEN h < 12 THEN 'manha'
                  WHEN h < 18 THEN 'tarde' ELSE 'noite' END
      FROM range(24) AS hours(h)
