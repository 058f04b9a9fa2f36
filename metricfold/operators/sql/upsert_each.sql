-- Every update row applied on its own to the stored state: an id's type is the stored one, else its first valid row's.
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
st AS (SELECT id, mtype, delta, value, nullif(hash, '') AS hash FROM metric_state),
firsts AS (SELECT id, arg_min(mtype, (seq, pos)) AS mtype, first(delta ORDER BY seq, pos) AS delta0,
                  first(value ORDER BY seq, pos) AS value0, first(hash ORDER BY seq, pos) AS hash FROM ok GROUP BY id),
types AS (SELECT coalesce(s.id, f.id) AS id, coalesce(s.mtype, f.mtype) AS mtype FROM st s FULL JOIN firsts f ON s.id = f.id),
same AS (SELECT o.* FROM ok o JOIN types t ON o.id = t.id AND o.mtype = t.mtype),
agg AS (SELECT id, SUM(CAST(delta AS HUGEINT)) AS dsum, arg_max(value, (seq, pos)) AS vlast, count(*) AS n FROM same GROUP BY id)
SELECT t.id, t.mtype,
       CASE WHEN s.id IS NOT NULL THEN
              CASE WHEN s.mtype = 'counter' AND a.n > 0 THEN
                CAST(((coalesce(CAST(s.delta AS HUGEINT), 0) + a.dsum + 9223372036854775808) % 18446744073709551616 + 18446744073709551616) % 18446744073709551616 - 9223372036854775808 AS BIGINT)
              ELSE s.delta END
            WHEN t.mtype = 'counter' THEN
              CAST(((a.dsum + 9223372036854775808) % 18446744073709551616 + 18446744073709551616) % 18446744073709551616 - 9223372036854775808 AS BIGINT)
            ELSE f.delta0 END AS delta,
       CASE WHEN s.id IS NOT NULL THEN CASE WHEN s.mtype = 'gauge' AND a.n > 0 THEN a.vlast ELSE s.value END
            WHEN t.mtype = 'gauge' THEN a.vlast ELSE f.value0 END AS value,
       CASE WHEN s.id IS NOT NULL THEN s.hash ELSE f.hash END AS hash
FROM types t LEFT JOIN st s ON t.id = s.id LEFT JOIN firsts f ON t.id = f.id LEFT JOIN agg a ON t.id = a.id
