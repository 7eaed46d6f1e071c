-- needs: bike_counts
WITH states AS (
    SELECT *, CASE WHEN num_bikes_available <= 0 THEN 'empty'
                   WHEN num_docks_available <= 0 THEN 'full' END AS state
    FROM bike_counts
), flagged AS (
    SELECT *, state = lag(state) OVER (PARTITION BY station_id ORDER BY observed_at_utc)
              AND observed_at_utc <= previous_at + INTERVAL 1 HOUR AS goes_on
    FROM states
), numbered AS (
    SELECT *, count(*) FILTER (goes_on IS NOT TRUE) OVER (
               PARTITION BY station_id ORDER BY observed_at_utc
           ) AS episode
    FROM flagged
)
SELECT station_id, min(observed_at_utc) AS started_at, state, max(observed_at_utc) AS last_seen_at,
       last(if(next_at <= observed_at_utc + INTERVAL 1 HOUR, next_at, NULL)
           ORDER BY observed_at_utc)
           AS ended_at,
       count(*) AS readings
FROM numbered WHERE state IS NOT NULL GROUP BY station_id, episode, state
