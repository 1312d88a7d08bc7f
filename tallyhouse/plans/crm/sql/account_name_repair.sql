-- DuckDB's levenshtein counts bytes, so it only narrows the pairs down. Code points decide.
WITH unknown AS (
    SELECT account, lower(trim(account, ' ')) AS typed, count(*) AS deals
    FROM deals ANTI JOIN accounts USING (account)
    WHERE account IS NOT NULL
    GROUP BY account
),
known AS (SELECT account AS name, lower(trim(account, ' ')) AS meant FROM accounts),
near AS (
    SELECT account, name, (typed <> meant)::INT AS distance
    FROM unknown JOIN known
        ON length(meant) BETWEEN length(typed) - 1 AND length(typed) + 1
    WHERE CASE WHEN levenshtein(typed, meant) <= 4 THEN list_bool_or([
        typed[:i - 1] = meant[:i - 1]
        AND (typed[i + 1:] IN (meant[i + 1:], meant[i:]) OR typed[i:] = meant[i + 1:])
        FOR i IN range(1, length(typed) + 2)
    ]) END
    QUALIFY distance = min(distance) OVER (PARTITION BY account)
)
SELECT account, deals, min(name) AS suggested_account, min(distance) AS distance,
       count(name) AS candidates
FROM unknown LEFT JOIN near USING (account)
GROUP BY account, deals
