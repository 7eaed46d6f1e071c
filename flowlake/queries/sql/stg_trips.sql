-- needs: trip_copies
SELECT * EXCLUDE (copy) FROM trip_copies WHERE copy = 1
