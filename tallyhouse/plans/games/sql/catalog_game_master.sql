WITH ballots AS (
    SELECT game, provider, game_category, nullif(volatility_label, '') AS volatility_label,
           release_year, CASE WHEN isfinite(rtp) THEN rtp END AS rtp
    FROM {{loosely_typed_catalog}}
    WHERE casino <> '' AND game <> ''
    QUALIFY row_no = max(row_no) OVER (PARTITION BY casino, game)
),
counted AS (
    SELECT *, count(provider) OVER (PARTITION BY game, provider) AS provider_votes,
           count(game_category) OVER (PARTITION BY game, game_category) AS category_votes,
           count(volatility_label) OVER (PARTITION BY game, volatility_label) AS label_votes,
           count(release_year) OVER (PARTITION BY game, release_year) AS year_votes,
           count(rtp) OVER (PARTITION BY game, rtp) AS rtp_votes
    FROM ballots
),
games AS (
    SELECT game, count(*) AS casinos,
           last(provider ORDER BY provider_votes, provider) AS provider,
           last(game_category ORDER BY category_votes, game_category) AS game_category,
           last(volatility_label ORDER BY label_votes, volatility_label) AS volatility_label,
           last(release_year ORDER BY year_votes, release_year) AS release_year,
           last(rtp ORDER BY rtp_votes, rtp) AS rtp,
           (count(DISTINCT provider) > 1)::INT + (count(DISTINCT game_category) > 1)::INT
               + (count(DISTINCT volatility_label) > 1)::INT
               + (count(DISTINCT release_year) > 1)::INT + (count(DISTINCT rtp) > 1)::INT
               AS disputed_fields
    FROM counted
    GROUP BY game
)
SELECT *, (SELECT count(*) FROM ballots WHERE game = games.game AND rtp < games.rtp) AS reduced_casinos
FROM games
