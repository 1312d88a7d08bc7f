WITH returns AS (
    SELECT casino, game, arg_max(rtp, row_no) AS rtp, count(*) OVER (PARTITION BY casino) AS games
    FROM {{typed_catalog}}
    WHERE casino IS NOT NULL AND game IS NOT NULL AND isfinite(rtp)
    GROUP BY casino, game
)
SELECT a.casino AS casino_a, b.casino AS casino_b, count(*) AS shared_games,
       count(*) / (a.games + b.games - count(*)) AS overlap,
       count(*) FILTER (a.rtp > b.rtp) AS a_better,
       count(*) FILTER (b.rtp > a.rtp) AS b_better
FROM returns AS a JOIN returns AS b ON a.game = b.game AND a.casino < b.casino
GROUP BY a.casino, b.casino, a.games, b.games
