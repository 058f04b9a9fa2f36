-- Running count of each source's distinct runtime samples in ts order.
SELECT source, ts, row_number() OVER (PARTITION BY source ORDER BY ts) AS poll_count
FROM (SELECT DISTINCT source, ts FROM runtime_samples)
