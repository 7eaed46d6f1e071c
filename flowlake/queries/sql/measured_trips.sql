-- needs: measured_copies
SELECT * FROM measured_copies WHERE copy = 1
