WITH best AS (
    FROM {{typed_catalog}}
    WHERE casino IS NOT NULL AND game IS NOT NULL AND game_category IS NOT NULL
      AND isfinite(rtp) AND rtp <= 100
    QUALIFY rtp = max(rtp) OVER (PARTITION BY game_category, game)
)
SELECT game_category,
       row_number() OVER (PARTITION BY game_category ORDER BY rtp DESC, game)::INT AS game_rank,
       game, rtp AS best_rtp, count(DISTINCT casino) AS casinos
FROM best
GROUP BY game_category, game, rtp
QUALIFY game_rank <= 10
