-- Every update row applied on its own: the first valid row fixes the id's type, rows of the other type are ignored.
WITH d AS (SELECT DISTINCT ON (seq, pos) * FROM metric_updates),
n AS (
  SELECT seq, pos, ts, client_ip,
         regexp_replace(id, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS id,
         lower(regexp_replace(mtype, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS mtype,
         delta, value,
         nullif(regexp_replace(hash, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS hash
  FROM d),
v AS (
  SELECT *, CASE WHEN id IS NULL OR id = '' THEN 'missing_id'
                 WHEN mtype IS NULL OR mtype NOT IN ('gauge', 'counter') THEN 'bad_type'
                 WHEN (mtype = 'counter' AND delta IS NULL) OR (mtype = 'gauge' AND value IS NULL) THEN 'bad_value'
                 ELSE 'ok' END AS status
  FROM n),
ok AS (SELECT * FROM v WHERE status = 'ok'),
firsts AS (SELECT id, arg_min(mtype, (seq, pos)) AS mtype, first(delta ORDER BY seq, pos) AS delta0,
                  first(value ORDER BY seq, pos) AS value0, first(hash ORDER BY seq, pos) AS hash FROM ok GROUP BY id),
same AS (SELECT o.* FROM ok o JOIN firsts f ON o.id = f.id AND o.mtype = f.mtype)
SELECT f.id, f.mtype,
       CASE WHEN f.mtype = 'counter' THEN
         (SELECT CAST(((SUM(CAST(delta AS HUGEINT)) + 9223372036854775808) % 18446744073709551616 + 18446744073709551616) % 18446744073709551616 - 9223372036854775808 AS BIGINT) FROM same s WHERE s.id = f.id) ELSE f.delta0 END AS delta,
       CASE WHEN f.mtype = 'gauge' THEN (SELECT arg_max(value, (seq, pos)) FROM same s WHERE s.id = f.id) ELSE f.value0 END AS value,
       f.hash
FROM firsts f
