WITH split AS (
    SELECT
        line_no,
        line_text,
        regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",][^,]*|),', 1) AS fields,
        [
            nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN fields
        ] AS texts
    FROM zone_csv
)
SELECT
    texts[1]::BIGINT AS locationid, texts[2] AS borough, texts[3] AS zone, texts[4] AS service_zone
FROM split
WHERE len(fields) = 4
    AND array_to_string(fields, ',') = line_text
    AND regexp_full_match(texts[1], '[0-9]{1,18}')
QUALIFY line_no = max(line_no) OVER (PARTITION BY locationid)
