-- Null counts per airport property.
WITH a AS (SELECT * FROM graph_vertices WHERE labelV = 'airport')
SELECT p.property, (SELECT count(*) FROM a) AS airports, p.nulls FROM (
  SELECT 'code' AS property, count(*) FILTER (WHERE code IS NULL) AS nulls FROM a
  UNION ALL SELECT 'icao', count(*) FILTER (WHERE icao IS NULL) FROM a
  UNION ALL SELECT 'desc', count(*) FILTER (WHERE "desc" IS NULL) FROM a
  UNION ALL SELECT 'region', count(*) FILTER (WHERE region IS NULL) FROM a
  UNION ALL SELECT 'runways', count(*) FILTER (WHERE runways IS NULL) FROM a
  UNION ALL SELECT 'longest', count(*) FILTER (WHERE longest IS NULL) FROM a
  UNION ALL SELECT 'elev', count(*) FILTER (WHERE elev IS NULL) FROM a
  UNION ALL SELECT 'country', count(*) FILTER (WHERE country IS NULL) FROM a
  UNION ALL SELECT 'city', count(*) FILTER (WHERE city IS NULL) FROM a
  UNION ALL SELECT 'lat', count(*) FILTER (WHERE lat IS NULL) FROM a
  UNION ALL SELECT 'lon', count(*) FILTER (WHERE lon IS NULL) FROM a
  UNION ALL SELECT 'author', count(*) FILTER (WHERE author IS NULL) FROM a
  UNION ALL SELECT 'date', count(*) FILTER (WHERE date IS NULL) FROM a) p
