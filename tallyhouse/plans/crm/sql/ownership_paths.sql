-- Every account with each name at or above it, until the chain ends or comes back on itself.
WITH RECURSIVE paths AS (
    SELECT account, account AS above, [account] AS passed FROM accounts
    UNION ALL
    SELECT paths.account, step.subsidiary_of, list_append(passed, step.subsidiary_of)
    FROM paths JOIN accounts AS step ON step.account = paths.above
    WHERE NOT list_contains(passed, step.subsidiary_of)
)
SELECT account, above, len(passed)::INT - 1 AS depth FROM paths
