-- Category values that mean the same but are spelled in several ways.
WITH counted AS (SELECT category, count(*) AS row_count FROM raw_campaigns WHERE category IS NOT NULL GROUP BY category),
parts AS (SELECT *, string_split(category, '/') AS s FROM counted),
cleaned AS (
    SELECT *, lower(regexp_replace(s[1], '^[\s\pZ\x0B\x{85}]+|[\s\pZ\x0B\x{85}]+$', '', 'g')) AS clean_main,
        lower(regexp_replace(s[2], '^[\s\pZ\x0B\x{85}]+|[\s\pZ\x0B\x{85}]+$', '', 'g')) AS clean_sub,
        CASE WHEN len(s) > 1 THEN lower(s[1]) ELSE lower(regexp_replace(category, '^[\s\pZ\x0B\x{85}]+|[\s\pZ\x0B\x{85}]+$', '', 'g')) END AS main_category,
        lower(s[2]) AS sub_category
    FROM parts
),
families AS (SELECT clean_main, clean_sub FROM cleaned GROUP BY ALL HAVING count(DISTINCT s[1:2]) > 1)
SELECT category, c.clean_main, c.clean_sub, main_category, sub_category, row_count,
       main_category IS DISTINCT FROM c.clean_main OR sub_category IS DISTINCT FROM c.clean_sub AS needs_trim
FROM cleaned c JOIN families f ON f.clean_main = c.clean_main AND f.clean_sub IS NOT DISTINCT FROM c.clean_sub
