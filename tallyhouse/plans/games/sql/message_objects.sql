-- Each message with its value as `object` if that is one UTF-8 JSON object, and otherwise null.
SELECT * EXCLUDE (text),
       CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') THEN text END AS object
FROM (SELECT *, try(decode(message_value)) AS text FROM game_messages)
