-- Feed files delivered more than 48 hours after export or after a later-exported file.
WITH f AS (
  SELECT file_name, exported_at, delivered_at,
         (epoch_us(delivered_at) - epoch_us(exported_at)) / 3600000000.0 AS lag_hours
  FROM graphml_files),
x AS (
  SELECT f.*,
         coalesce(exported_at IS NOT NULL AND lag_hours > 48, false) AS late,
         coalesce(exported_at IS NOT NULL AND EXISTS (
           SELECT 1 FROM graphml_files g
           WHERE g.exported_at > f.exported_at AND g.delivered_at < f.delivered_at), false) AS out_of_order
  FROM f)
SELECT * FROM x WHERE late OR out_of_order
