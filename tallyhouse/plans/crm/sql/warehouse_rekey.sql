WITH placed AS (FROM {{key_segments}} JOIN {{layouts}} USING (table_name, column_name))
SELECT table_name, now.segment, now.column_name AS distribution_key, count(*) AS rows_cnt,
       count(DISTINCT now.text) AS distinct_keys,
       count(*) FILTER (now.segment <> earlier.segment) AS moved_in
FROM placed AS now JOIN placed AS earlier USING (table_name, id)
WHERE now.layout = 'changed' AND earlier.layout = 'initial' AND table_name <> 'products'
GROUP BY ALL
