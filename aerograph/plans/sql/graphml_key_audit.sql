-- Per feed file and target property: declaration, declared type, type match and default.
WITH t AS (
  SELECT * FROM (VALUES
    ('node','labelV','string'), ('node','type','string'), ('node','code','string'),
    ('node','icao','string'), ('node','desc','string'), ('node','region','string'),
    ('node','runways','int'), ('node','longest','int'), ('node','elev','int'),
    ('node','country','string'), ('node','city','string'), ('node','lat','double'),
    ('node','lon','double'), ('node','author','string'), ('node','date','string'),
    ('edge','labelE','string'), ('edge','dist','int')) AS t(kind, property, target_type)),
k AS (SELECT DISTINCT ON (file_name, key_id) * FROM graphml_keys),
j AS (
  SELECT f.file_name, t.property, t.target_type,
         count(k.key_id) AS n, any_value(k.attr_type) AS one_type,
         bool_or(k.default_value IS NOT NULL) AS any_default
  FROM graphml_files f CROSS JOIN t
  LEFT JOIN k ON k.file_name = f.file_name AND k.key_for = t.kind AND k.attr_name = t.property
  GROUP BY ALL)
SELECT file_name, property, n > 0 AS declared,
       CASE WHEN n = 1 THEN one_type END AS declared_type,
       CASE WHEN n > 0 THEN coalesce(CASE WHEN n = 1 THEN one_type END = target_type, false) END AS type_ok,
       coalesce(any_default, false) AS has_default
FROM j
