-- needs: trip_ends
SELECT count(*) AS codes, count(station_id) AS matched, matched / nullif(codes, 0) AS match_rate,
       CASE WHEN match_rate < 0.95 THEN 'fail' ELSE 'pass' END AS status
FROM (SELECT DISTINCT code, station_id FROM trip_ends)
