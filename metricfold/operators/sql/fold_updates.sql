-- Each batch's valid rows folded into one row per id.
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
single AS (SELECT seq, id FROM ok GROUP BY seq, id HAVING count(DISTINCT mtype) = 1)
SELECT o.seq, o.id,
       arg_min(o.mtype, o.pos) AS mtype,
       CASE WHEN arg_min(o.mtype, o.pos) = 'counter' THEN
         CAST(((SUM(CAST(o.delta AS HUGEINT)) + 9223372036854775808) % 18446744073709551616 + 18446744073709551616) % 18446744073709551616 - 9223372036854775808 AS BIGINT)
       ELSE first(o.delta ORDER BY o.pos) END AS delta,
       CASE WHEN arg_min(o.mtype, o.pos) = 'gauge' THEN last(o.value ORDER BY o.pos) ELSE first(o.value ORDER BY o.pos) END AS value,
       first(o.hash ORDER BY o.pos) AS hash,
       CAST(min(o.pos) AS INTEGER) AS first_pos
FROM ok o JOIN single s ON o.seq = s.seq AND o.id = s.id
GROUP BY o.seq, o.id
