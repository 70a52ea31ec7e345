SELECT
    CAST(exported_at AT TIME ZONE 'UTC' AS DATE) AS export_day,
    count(*) FILTER (delivered_at - exported_at <= INTERVAL 48 HOURS) AS files,
    CAST(coalesce(sum(declared_bytes) FILTER (delivered_at - exported_at <= INTERVAL 48 HOURS), 0) AS BIGINT) AS declared_bytes,
    count(*) FILTER (delivered_at - exported_at > INTERVAL 48 HOURS) AS late_files
FROM graphml_files
WHERE exported_at IS NOT NULL
GROUP BY 1
