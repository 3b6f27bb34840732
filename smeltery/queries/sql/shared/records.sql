-- include: responses
-- records: the elements of the good responses. As in Spark, record_json escapes characters beyond U+FFFF.
elements AS (
    SELECT response_id, pull_id, cycle_at, page,
           unnest(range(record_count))::INTEGER AS pos,
           unnest(json_extract(doc, '$.data[*]')) AS record
    FROM responses
    WHERE good
),
records AS (
    SELECT *,
           if(regexp_matches(record::VARCHAR, '[\x{10000}-\x{10FFFF}]'),
              array_to_string(list_transform(string_split(record::VARCHAR, ''), lambda c: if(
                  unicode(c) > 65535, printf('\u%X\u%X', 55232 + unicode(c) // 1024, 56320 + unicode(c) % 1024), c
              )), ''),
              coalesce(record::VARCHAR, 'null')) AS record_json
    FROM elements
),
