SELECT created_at, CASE WHEN regexp_full_match(created_at, '(?i:mon|tue|wed|thu|fri|sat|sun) [A-Za-z]{3} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4}') THEN timezone('UTC', try_strptime(substr(created_at, 5), '%b %d %H:%M:%S %z %Y')) END AS parsed_at
FROM (SELECT DISTINCT created_at FROM tweet_rows WHERE created_at IS NOT NULL)
