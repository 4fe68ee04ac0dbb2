-- Workbook files found under each site's folder: names ending in .xlsx (any case) that are not
-- office lock files (~$...), flagged when another listed file of the same site has equal content.
WITH listed AS (
    SELECT site_id, file_path, content_sha256, size_bytes, modified_at,
           regexp_extract(file_path, '[^/]*$') AS name
    FROM report_files
)
SELECT site_id, file_path, content_sha256, size_bytes, modified_at,
       count(*) OVER (PARTITION BY site_id, content_sha256) > 1 AS duplicate_content
FROM listed
WHERE lower(name) LIKE '%.xlsx' AND NOT starts_with(name, '~$')
