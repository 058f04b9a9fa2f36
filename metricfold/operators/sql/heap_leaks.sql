-- Longest series of rising heap floors per agent run; samples with one number of collections form a cycle.
WITH samples AS (
    SELECT DISTINCT ON (source, ts) source, ts, NumGC, HeapAlloc FROM runtime_samples
), marked AS (
    SELECT *, (NumGC IS DISTINCT FROM lag(NumGC) OVER (PARTITION BY source ORDER BY ts))::INT AS begins FROM samples
), numbered AS (
    SELECT *, sum(begins) OVER (PARTITION BY source ORDER BY ts) AS cycle FROM marked
), cycles AS (
    SELECT source, cycle, min(ts) AS ts, min(HeapAlloc) AS floor FROM numbered GROUP BY source, cycle
), steps AS (
    SELECT *, coalesce(floor > lag(floor) OVER (PARTITION BY source ORDER BY cycle), false) AS up FROM cycles
), series AS (
    SELECT *, sum((NOT up)::INT) OVER (PARTITION BY source ORDER BY cycle) AS rise FROM steps
), rises AS (
    SELECT source, rise, count(*) - 1 AS rising, min(ts) AS start, arg_min(floor, cycle) AS low, arg_max(floor, cycle) AS high
    FROM series GROUP BY source, rise
), best AS (
    SELECT * FROM rises QUALIFY row_number() OVER (PARTITION BY source ORDER BY rising DESC, start) = 1
), ends AS (
    SELECT source, count(*) AS cycles, arg_min(floor, cycle) AS first_floor, arg_max(floor, cycle) AS last_floor
    FROM cycles GROUP BY source
)
SELECT source, cycles, first_floor, last_floor, rising, CASE WHEN rising > 0 THEN start END AS rise_start,
       CASE WHEN rising > 0 THEN low END AS rise_low, CASE WHEN rising > 0 THEN high END AS rise_high
FROM ends JOIN best USING (source)
