WITH src AS (SELECT DISTINCT upper(object_name) AS n FROM source_catalog WHERE object_schema <> 'INFORMATION_SCHEMA'),
logged AS (SELECT DISTINCT upper(object_name) AS n FROM object_log),
pub AS (SELECT DISTINCT upper(view_name) AS n FROM published_views),
live AS (SELECT DISTINCT upper(c.object_name) AS n FROM object_log c
         WHERE c.action = 'CREATE'
           AND NOT EXISTS (SELECT 1 FROM object_log d WHERE d.action = 'DROP' AND d.object_schema = c.object_schema
                           AND d.object_name = c.object_name AND d.curr_table_version = c.curr_table_version)),
names AS (SELECT n FROM src UNION SELECT n FROM logged UNION SELECT n FROM pub)
SELECT n AS name,
       CASE WHEN n NOT IN (SELECT n FROM src) THEN 'source'
            WHEN n NOT IN (SELECT n FROM live) THEN 'snapshot'
            WHEN n NOT IN (SELECT n FROM pub) THEN 'published'
            ELSE 'present' END AS stage
FROM names
