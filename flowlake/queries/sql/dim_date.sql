-- needs: stg_trips stg_station_status
WITH times AS (
    SELECT unnest([started_at_utc, ended_at_utc])::DATE AS seen FROM stg_trips
    UNION ALL SELECT observed_at_utc::DATE FROM stg_station_status
)
SELECT (year(date_day) * 10000 + month(date_day) * 100 + day(date_day))::INT AS date_key, date_day,
       year(date_day) AS year, month(date_day) AS month, day(date_day) AS day,
       dayofweek(date_day) AS day_of_week, dayname(date_day) AS day_name,
       isodow(date_day) > 5 AS is_weekend
FROM (SELECT min(seen) + unnest(range(max(seen) - min(seen) + 1))::INT AS date_day FROM times)
