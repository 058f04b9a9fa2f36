-- The stored row answering each lookup, with bad_type, not_found or bad_value where it cannot be answered.
WITH l AS (
  SELECT seq,
         lower(regexp_replace(mtype, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS mtype,
         regexp_replace(id, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS id
  FROM (SELECT DISTINCT ON (seq) * FROM metric_lookups)),
a AS (
  SELECT l.seq, s.id AS s_id, s.mtype AS s_mtype, s.delta AS s_delta, s.value AS s_value,
         nullif(s.hash, '') AS s_hash,
         CASE WHEN l.mtype IS NULL OR l.mtype NOT IN ('gauge', 'counter') THEN 'bad_type'
              WHEN s.id IS NULL OR s.mtype <> l.mtype THEN 'not_found'
              WHEN (s.mtype = 'counter' AND s.delta IS NULL) OR (s.mtype = 'gauge' AND s.value IS NULL) THEN 'bad_value'
              ELSE 'ok' END AS status
  FROM l LEFT JOIN metric_state s ON l.id = s.id)
SELECT seq, status,
       CASE WHEN status = 'ok' THEN s_id END AS id,
       CASE WHEN status = 'ok' THEN s_mtype END AS mtype,
       CASE WHEN status = 'ok' THEN s_delta END AS delta,
       CASE WHEN status = 'ok' THEN s_value END AS value,
       CASE WHEN status = 'ok' THEN s_hash END AS hash
FROM a
