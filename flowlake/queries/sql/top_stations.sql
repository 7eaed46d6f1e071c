-- needs: trip_ends
SELECT measure, row_number() OVER (PARTITION BY measure ORDER BY count(*) DESC, code)::INT AS place,
       code, count(*) AS trips
FROM (SELECT code, unnest(['total', if(change < 0, 'departures', 'arrivals')]) AS measure
    FROM trip_ends)
GROUP BY measure, code QUALIFY place <= 20
