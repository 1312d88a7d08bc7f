WITH listed AS (
    FROM {{loosely_typed_catalog}}
    WHERE casino <> '' AND game <> ''
    QUALIFY row_no = max(row_no) OVER (PARTITION BY casino, game)
),
sent AS (
    FROM (WITH written AS (FROM {{decoded_messages}}) FROM {{loosely_typed_listings}})
    WHERE casino <> '' AND game <> ''
    QUALIFY row_number() OVER (
        PARTITION BY casino, game ORDER BY sent_at DESC, kafka_partition DESC, kafka_offset DESC
    ) = 1
)
SELECT casino, game,
       CASE WHEN sent_at IS NULL THEN 'only_catalog'
            WHEN row_no IS NULL THEN 'only_feed'
            WHEN (listed.rtp IS NOT DISTINCT FROM sent.rtp OR abs(listed.rtp - sent.rtp) <= 1e-12)
             AND (listed.max_win IS NOT DISTINCT FROM sent.max_win
                  OR abs(listed.max_win - sent.max_win) <= 1e-12)
             AND listed.release_year IS NOT DISTINCT FROM sent.release_year THEN 'same'
            ELSE 'different'
       END AS outcome,
       listed.rtp AS catalog_rtp, sent.rtp AS feed_rtp
FROM listed FULL JOIN sent USING (casino, game)
