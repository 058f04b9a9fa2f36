-- Every stored row, an empty hash read as NULL.
SELECT id, mtype, delta, value, nullif(hash, '') AS hash FROM metric_state
