-- Every update each report carries: scalar gauges, CPU gauges and the PollCount counter.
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
  ASOF LEFT JOIN hs h ON t.source = h.source AND t.ts >= h.ts),
g AS (
  SELECT source, tick_ts, 'Alloc' AS id, CAST(Alloc AS DOUBLE) AS value FROM rec UNION ALL
  SELECT source, tick_ts, 'BuckHashSys' AS id, CAST(BuckHashSys AS DOUBLE) AS value FROM rec UNION ALL
  SELECT source, tick_ts, 'Frees' AS id, CAST(Frees AS DOUBLE) AS value FROM rec UNION ALL
  SELECT source, tick_ts, 'GCCPUFraction' AS id, CAST(GCCPUFraction AS DOUBLE) AS value FROM rec UNION ALL
  SELECT source, tick_ts, 'GCSys' AS id, CAST(GCSys AS DOUBLE) AS value FROM rec UNION ALL
  SELECT source, tick_ts, 'HeapAlloc' AS id, CAST(HeapAlloc AS DOUBLE) AS value FROM rec UNION ALL
  SELECT source, tick_ts, 'HeapIdle' AS id, CAST(HeapIdle AS DOUBLE) AS value FROM rec UNION ALL
  SELECT source, tick_ts, 'HeapInuse' AS id, CAST(HeapInuse AS DOUBLE) AS value FROM rec UNION ALL
  SELECT source, tick_ts, 'HeapObjects' AS id, CAST(HeapObjects AS DOUBLE) AS value FROM rec UNION ALL
  SELECT source, tick_ts, 'HeapReleased' AS id, CAST(HeapReleased AS DOUBLE) AS value FROM rec UNION ALL
  SELECT source, tick_ts, 'HeapSys' AS id, CAST(HeapSys AS DOUBLE) AS value FROM rec UNION ALL
  SELECT source, tick_ts, 'LastGC' AS id, CAST(LastGC AS DOUBLE) AS value FROM rec UNION ALL
  SELECT source, tick_ts, 'Lookups' AS id, CAST(Lookups AS DOUBLE) AS value FROM rec UNION ALL
  SELECT source, tick_ts, 'MCacheInuse' AS id, CAST(MCacheInuse AS DOUBLE) AS value FROM rec UNION ALL
  SELECT source, tick_ts, 'MCacheSys' AS id, CAST(MCacheSys AS DOUBLE) AS value FROM rec UNION ALL
  SELECT source, tick_ts, 'MSpanInuse' AS id, CAST(MSpanInuse AS DOUBLE) AS value FROM rec UNION ALL
  SELECT source, tick_ts, 'MSpanSys' AS id, CAST(MSpanSys AS DOUBLE) AS value FROM rec UNION ALL
  SELECT source, tick_ts, 'Mallocs' AS id, CAST(Mallocs AS DOUBLE) AS value FROM rec UNION ALL
  SELECT source, tick_ts, 'NextGC' AS id, CAST(NextGC AS DOUBLE) AS value FROM rec UNION ALL
  SELECT source, tick_ts, 'NumForcedGC' AS id, CAST(NumForcedGC AS DOUBLE) AS value FROM rec UNION ALL
  SELECT source, tick_ts, 'NumGC' AS id, CAST(NumGC AS DOUBLE) AS value FROM rec UNION ALL
  SELECT source, tick_ts, 'OtherSys' AS id, CAST(OtherSys AS DOUBLE) AS value FROM rec UNION ALL
  SELECT source, tick_ts, 'PauseTotalNs' AS id, CAST(PauseTotalNs AS DOUBLE) AS value FROM rec UNION ALL
  SELECT source, tick_ts, 'StackInuse' AS id, CAST(StackInuse AS DOUBLE) AS value FROM rec UNION ALL
  SELECT source, tick_ts, 'StackSys' AS id, CAST(StackSys AS DOUBLE) AS value FROM rec UNION ALL
  SELECT source, tick_ts, 'Sys' AS id, CAST(Sys AS DOUBLE) AS value FROM rec UNION ALL
  SELECT source, tick_ts, 'TotalAlloc' AS id, CAST(TotalAlloc AS DOUBLE) AS value FROM rec UNION ALL
  SELECT source, tick_ts, 'RandomValue' AS id, CAST(RandomValue AS DOUBLE) AS value FROM rec UNION ALL
  SELECT source, tick_ts, 'TotalMemory' AS id, CAST(TotalMemory AS DOUBLE) AS value FROM rec UNION ALL
  SELECT source, tick_ts, 'FreeMemory' AS id, CAST(FreeMemory AS DOUBLE) AS value FROM rec 
  UNION ALL
  SELECT source, tick_ts, 'CPUutilization' || CAST(k AS VARCHAR) AS id, CPUutilization[k] AS value
  FROM rec, range(1, len(CPUutilization) + 1) AS r(k))
SELECT source, tick_ts, id, 'gauge' AS mtype, CAST(NULL AS BIGINT) AS delta, value FROM g
UNION ALL
SELECT source, tick_ts, 'PollCount', 'counter', poll_count, CAST(NULL AS DOUBLE) FROM rec
