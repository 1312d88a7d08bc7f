-- The enclosing statement's `written` listings, typed with the catalogue's further spellings of
-- numbers: a type suffix, and inf or nan in any case. Hexadecimal numbers are not covered.
WITH listings AS (
    SELECT * EXCLUDE (rtp, min_bet, max_win, max_multiplier),
           regexp_replace(regexp_replace(regexp_replace(
               COLUMNS(['rtp', 'min_bet', 'max_win', 'max_multiplier']),
               '([\d.])[fFdD]\s*$', '\1'), '(?i)inf(inity)?\s*$', 'Infinity'),
               '^\s*((?i:nan)|[+-]NaN)\s*$', 'NaN')
    FROM written
)
FROM {{typed_listings}}
