-- Capacity figures of every agent run over its distinct samples; NULL and NaN readings are left out.
WITH polls AS (
    SELECT source, ts, HeapAlloc, lag(ts) OVER (PARTITION BY source ORDER BY ts) AS previous
    FROM (SELECT DISTINCT ON (source, ts) source, ts, HeapAlloc FROM runtime_samples)
), reads AS (
    SELECT DISTINCT ON (source, ts) source, ts, TotalMemory, FreeMemory, CPUutilization FROM host_samples
), cpu AS (
    SELECT source, avg(v) AS mean_cpu, max(v) AS peak_cpu
    FROM (SELECT source, unnest(CPUutilization) AS v FROM reads) WHERE NOT isnan(v) GROUP BY source
), free AS (
    SELECT source, min(FreeMemory / TotalMemory) AS lowest_free
    FROM reads WHERE TotalMemory > 0 AND NOT isnan(FreeMemory / TotalMemory) GROUP BY source
), p AS (
    SELECT source, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS polls,
           max((epoch_us(ts) - epoch_us(previous)) / 1e6) AS longest_gap, max(HeapAlloc) AS peak_heap
    FROM polls GROUP BY source
), h AS (
    SELECT source, min(ts) AS first_ts, max(ts) AS last_ts,
           count(*) FILTER (TotalMemory IS NULL OR FreeMemory IS NULL OR len(CPUutilization) = 0) AS failed_reads
    FROM reads GROUP BY source
)
SELECT source, least(p.first_ts, h.first_ts) AS first_ts, greatest(p.last_ts, h.last_ts) AS last_ts,
       coalesce(polls, 0) AS polls, longest_gap, coalesce(failed_reads, 0) AS failed_reads, peak_heap,
       mean_cpu, peak_cpu, lowest_free
FROM p FULL JOIN h USING (source) LEFT JOIN cpu USING (source) LEFT JOIN free USING (source)
