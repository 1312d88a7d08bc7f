WITH marked AS (
    SELECT casino, sent_at,
           sent_at > lag(sent_at) OVER (PARTITION BY casino ORDER BY sent_at) + INTERVAL 30 MINUTE
               AS after_silence
    FROM {{decoded_messages}}
    WHERE casino IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (after_silence) OVER (PARTITION BY casino ORDER BY sent_at) AS session
    FROM marked
)
SELECT casino, min(sent_at) AS first_sent, max(sent_at) AS last_sent, count(*) AS messages
FROM numbered
GROUP BY casino, session
