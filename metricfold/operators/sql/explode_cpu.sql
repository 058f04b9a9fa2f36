-- Gauges CPUutilization1..N from each report record's CPU array.
WITH rt AS (SELECT *, row_number() OVER (PARTITION BY source ORDER BY ts) AS poll_count
       FROM (SELECT DISTINCT ON (source, ts) * FROM runtime_samples)),
hs AS (SELECT DISTINCT ON (source, ts) * FROM host_samples WHERE TotalMemory IS NOT NULL AND FreeMemory IS NOT NULL),
rec AS (
  SELECT t.source, t.ts AS tick_ts,
       coalesce(r.Alloc, 0) AS Alloc,
       coalesce(r.BuckHashSys, 0) AS BuckHashSys,
       coalesce(r.Frees, 0) AS Frees,
       coalesce(r.GCCPUFraction, 0.0) AS GCCPUFraction,
       coalesce(r.GCSys, 0) AS GCSys,
       coalesce(r.HeapAlloc, 0) AS HeapAlloc,
       coalesce(r.HeapIdle, 0) AS HeapIdle,
       coalesce(r.HeapInuse, 0) AS HeapInuse,
       coalesce(r.HeapObjects, 0) AS HeapObjects,
       coalesce(r.HeapReleased, 0) AS HeapReleased,
       coalesce(r.HeapSys, 0) AS HeapSys,
       coalesce(r.LastGC, 0) AS LastGC,
       coalesce(r.Lookups, 0) AS Lookups,
       coalesce(r.MCacheInuse, 0) AS MCacheInuse,
       coalesce(r.MCacheSys, 0) AS MCacheSys,
       coalesce(r.MSpanInuse, 0) AS MSpanInuse,
       coalesce(r.MSpanSys, 0) AS MSpanSys,
       coalesce(r.Mallocs, 0) AS Mallocs,
       coalesce(r.NextGC, 0) AS NextGC,
       coalesce(r.NumForcedGC, 0) AS NumForcedGC,
       coalesce(r.NumGC, 0) AS NumGC,
       coalesce(r.OtherSys, 0) AS OtherSys,
       coalesce(r.PauseTotalNs, 0) AS PauseTotalNs,
       coalesce(r.StackInuse, 0) AS StackInuse,
       coalesce(r.StackSys, 0) AS StackSys,
       coalesce(r.Sys, 0) AS Sys,
       coalesce(r.TotalAlloc, 0) AS TotalAlloc,
       coalesce(r.RandomValue, 0.0) AS RandomValue,
       coalesce(h.TotalMemory, 0.0) AS TotalMemory,
       coalesce(h.FreeMemory, 0.0) AS FreeMemory,
       coalesce(h.CPUutilization, []::DOUBLE[]) AS CPUutilization,
       coalesce(r.poll_count, 0) AS poll_count
  FROM report_ticks t
  ASOF LEFT JOIN rt r ON t.source = r.source AND t.ts >= r.ts
  ASOF LEFT JOIN hs h ON t.source = h.source AND t.ts >= h.ts)
SELECT source, tick_ts, 'CPUutilization' || CAST(k AS VARCHAR) AS id, CPUutilization[k] AS value
FROM rec, range(1, len(CPUutilization) + 1) AS r(k)
