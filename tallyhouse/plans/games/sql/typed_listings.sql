-- The enclosing statement's `listings` with typed fields, a `volatility_label` and a `risk_tier`.
WITH typed AS (
    SELECT * EXCLUDE (rtp, min_bet, max_win, max_multiplier, release_year, mobile_compatible),
           try_cast(regexp_extract(
               COLUMNS(['rtp', 'min_bet', 'max_win', 'max_multiplier']),
               '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|[+-]?Infinity)\s*$', 1
           ) AS DOUBLE),
           try_cast(trunc(try_cast(
               regexp_extract(release_year, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1) AS DOUBLE
           )) AS INT) AS release_year,
           mobile_compatible IN ('True', 'true', '1') AS mobile_compatible,
           lower(regexp_replace(coalesce(volatility, ''), '^[\s\pZ]+|[\s\pZ]+$', '', 'g'))
               AS volatility_label
    FROM listings
)
SELECT *, CASE
    WHEN rtp IS NULL THEN 'unknown'
    WHEN rtp < 95 OR volatility_label IN ('high', 'very high') THEN 'high'
    WHEN rtp >= 97 AND NOT isnan(rtp) AND volatility_label IN ('low', 'very low') THEN 'low'
    ELSE 'medium'
END AS risk_tier
FROM typed
