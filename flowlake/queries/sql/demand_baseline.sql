-- needs: baselines
SELECT * EXCLUDE (training_only) FROM baselines WHERE NOT training_only
