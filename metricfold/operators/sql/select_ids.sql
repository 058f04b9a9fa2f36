-- Stored rows whose id is one of the trimmed, non-empty looked-up ids.
WITH wanted AS (
  SELECT DISTINCT regexp_replace(id, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS id FROM metric_lookups)
SELECT s.id, s.mtype, s.delta, s.value, nullif(s.hash, '') AS hash
FROM metric_state s WHERE s.id IN (SELECT id FROM wanted WHERE id IS NOT NULL AND id <> '')
