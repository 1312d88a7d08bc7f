-- Each CSV record with its `fields` as text, and the `fault` that makes it unreadable, if any.
WITH layouts(target_table, kinds, required) AS (
    VALUES ('accounts', ['text', 'text', 'int', 'money', 'int', 'text', 'text'], [1, 2]),
           ('products', ['text', 'text', 'money'], [1, 2, 3]),
           ('sales_teams', ['text', 'text', 'text'], [1, 2, 3]),
           ('deals', ['text', 'text', 'text', 'text', 'text', 'date', 'date', 'money'], [1, 2, 3, 5])
),
split AS (
    SELECT *, [
        CASE WHEN field <> ''
             THEN replace(regexp_replace(field, '"((?:[^"]|"")*)"', '\1', 'g'), '""', '"')
        END
        FOR field IN regexp_extract_all(line_text || ',', '((?:[^",]|"[^"]*")*),', 1)
    ] AS fields
    FROM crm_csv_lines LEFT JOIN layouts USING (target_table)
    WHERE line_no <> 1
)
SELECT *, CASE
    WHEN kinds IS NULL THEN 'unknown_target'
    WHEN len(string_split(line_text, '"')) % 2 = 0 THEN 'quoting'
    WHEN len(fields) <> len(kinds) THEN 'field_count'
    WHEN list_bool_or([
        fields[i] IS NOT NULL AND NOT CASE kinds[i]
            WHEN 'int' THEN regexp_full_match(fields[i], '\s*[+-]?\d+\s*')
                AND try_cast(fields[i] AS INT) IS NOT NULL
            WHEN 'money' THEN regexp_full_match(fields[i], '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
                AND try_cast(fields[i] AS DECIMAL(14, 2)) IS NOT NULL
                AND abs(try_cast(fields[i] AS DECIMAL(20, 2))) < 1000000000000
            WHEN 'date' THEN regexp_full_match(fields[i], '\d{4}-\d\d-\d\d') AND fields[i] >= '0001'
                AND try_cast(fields[i] AS DATE) IS NOT NULL
            ELSE true
        END
        FOR i IN range(1, len(kinds) + 1)
    ]) THEN 'bad_value'
END AS fault
FROM split
