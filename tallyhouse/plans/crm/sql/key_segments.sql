-- For each row (`id`) and each column that may be a key, its `text` and the `segment` of four that
-- it hashes to. The hash is 32-bit Murmur3 with seed 42, fed as Spark feeds it: a date as its day
-- number, an amount as two words of cents, and text in four-byte words and then signed bytes.
WITH cells AS (
    SELECT 'deals' AS table_name, *
    FROM (SELECT opportunity_id AS id, COLUMNS(*)::VARCHAR FROM deals)
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (id))))
    UNION ALL
    SELECT 'accounts', account, unnest(['account', 'sector', 'subsidiary_of']),
           unnest([account, sector, subsidiary_of])
    FROM accounts
    UNION ALL
    SELECT 'sales_teams', sales_agent, unnest(['sales_agent', 'regional_office']),
           unnest([sales_agent, regional_office])
    FROM sales_teams
    UNION ALL
    SELECT 'products', product, 'product', product FROM products
),
encoded AS (
    SELECT *, [('0x' || pair)::HUGEINT FOR pair IN regexp_extract_all(hex(text), '..')] AS bytes,
           CASE WHEN column_name LIKE '%date' THEN 4 WHEN column_name = 'close_value' THEN 8
                ELSE strlen(text)
           END AS size
    FROM (SELECT DISTINCT column_name, text FROM cells WHERE text IS NOT NULL)
),
worded AS (
    SELECT *, CASE
        WHEN column_name LIKE '%date' THEN [(text::DATE - DATE '1970-01-01')::HUGEINT]
        WHEN column_name = 'close_value'
            THEN [replace(text, '.', '')::BIGINT, replace(text, '.', '')::BIGINT >> 32]
        ELSE [
            bytes[i] + bytes[i + 1] * 256 + bytes[i + 2] * 65536 + bytes[i + 3] * 16777216
            FOR i IN range(1, size - size % 4, 4)
        ] || [byte - byte // 128 * 256 FOR byte IN bytes[size - size % 4 + 1:]]
    END AS words
    FROM encoded
),
mixed AS (
    SELECT *, 4294967296::HUGEINT AS ring,
           [(word + ring) * 3432918353 % ring FOR word IN words] AS spread,
           [(word * 32768 % ring + word // 131072) * 461845907 % ring FOR word IN spread] AS blocks
    FROM worded
),
folded AS (
    SELECT *, xor(size, list_reduce(
        list_prepend(42::HUGEINT, blocks),
        lambda h, k: ((xor(h, k) * 8192 % ring + xor(h, k) // 524288) * 5 + 3864292196) % ring
    )) AS h0
    FROM mixed
),
finished AS (
    SELECT column_name, text,
           xor(h0, h0 // 65536) * 2246822507 % ring AS h1,
           xor(h1, h1 // 8192) * 3266489909 % ring AS h2,
           xor(h2, h2 // 65536) AS hash
    FROM folded
)
SELECT table_name, id, column_name, text, (coalesce(hash, 42) % 4)::INT AS segment
FROM cells LEFT JOIN finished USING (column_name, text)
