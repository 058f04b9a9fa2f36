-- Status of each batch from its own rows.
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
conflicts AS (
  SELECT DISTINCT seq FROM n
  WHERE id IS NOT NULL AND id <> '' AND mtype IN ('gauge', 'counter')
  GROUP BY seq, id HAVING count(DISTINCT mtype) = 2)
SELECT v.seq,
       CASE WHEN bool_or(status = 'missing_id') THEN 'missing_id'
            WHEN bool_or(status <> 'ok') THEN arg_min(status, CASE WHEN status <> 'ok' THEN pos END)
            WHEN max(c.seq) IS NOT NULL THEN 'type_conflict'
            ELSE 'ok' END AS status
FROM v LEFT JOIN conflicts c ON v.seq = c.seq
GROUP BY v.seq
