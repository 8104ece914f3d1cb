WITH tw AS (SELECT * FROM tweet_rows WHERE inbound),
texts AS (SELECT DISTINCT text FROM tw WHERE text IS NOT NULL),
tok AS (
    SELECT text, unnest(t) AS tok, unnest(generate_series(1, len(t))) AS i
    FROM (SELECT text, regexp_extract_all(lower(text), '[\p{L}'']+') AS t FROM texts)
),
tok_kind AS (
    SELECT tok.text, tok.i, l.kind, l.weight
    FROM tok LEFT JOIN polarity_words l ON l.word = tok.tok
),
tok_ctx AS (
    SELECT *,
           lag(kind, 1) OVER w AS k1, lag(weight, 1) OVER w AS w1,
           lag(kind, 2) OVER w AS k2, lag(weight, 2) OVER w AS w2
    FROM tok_kind WINDOW w AS (PARTITION BY text ORDER BY i)
),
contrib AS (
    SELECT text,
           CASE WHEN k1 = 'intensifier' THEN greatest(-1.0, least(1.0, weight * w1)) ELSE weight END AS v,
           CASE WHEN k1 = 'intensifier' THEN (CASE WHEN k2 = 'negator' THEN w2 END)
                ELSE (CASE WHEN k1 = 'negator' THEN w1 END) END AS nw
    FROM tok_ctx WHERE kind = 'polarity'
),
sent_raw AS (
    SELECT text, round(avg(CASE WHEN nw IS NULL THEN v ELSE v * nw END), 6) AS s FROM contrib GROUP BY text
),
sent AS (
    SELECT texts.text, coalesce(sent_raw.s, 0.0) AS sentiment_score FROM texts LEFT JOIN sent_raw USING (text)
),
rule_terms AS (
    SELECT priority, 'a' AS how, unnest(anywhere) AS term FROM brand_rules
    UNION ALL SELECT priority, 'w' AS how, unnest(words) AS term FROM brand_rules
    UNION ALL SELECT priority, 'r' AS how, regex AS term FROM brand_rules WHERE regex IS NOT NULL
),
term_candidates AS (
    SELECT x.text, x.lt, rt.priority, rt.how, rt.term
    FROM (SELECT text, lower(text) AS lt FROM texts) x
    JOIN rule_terms rt ON rt.how = 'r' OR contains(x.lt, rt.term)
),
text_hits AS (
    SELECT text, priority FROM term_candidates
    WHERE how = 'a'
       OR (how = 'w' AND regexp_matches(lt, '(^|[^\p{L}\p{N}_])\Q' || term || '\E($|[^\p{L}\p{N}_])'))
       OR (how = 'r' AND regexp_matches(lt, term))
    GROUP BY text, priority
),
wins AS (SELECT text, min(priority) AS priority FROM text_hits GROUP BY text),
brand AS (
    SELECT texts.text, coalesce(r.brand, 'Unknown') AS brand, coalesce(r.category, 'Uncategorized') AS category
    FROM texts LEFT JOIN wins USING (text) LEFT JOIN brand_rules r ON r.priority = wins.priority
),
fact_tweets AS (
    SELECT tw.*, coalesce(s.sentiment_score, 0.0) AS sentiment_score,
           CASE WHEN coalesce(s.sentiment_score, 0.0) > 0 THEN 'Positive' WHEN coalesce(s.sentiment_score, 0.0) < 0 THEN 'Negative' ELSE 'Neutral' END AS sentiment_label,
           coalesce(b.brand, 'Unknown') AS brand, coalesce(b.category, 'Uncategorized') AS category,
           CASE WHEN regexp_full_match(tw.created_at, '(?i:mon|tue|wed|thu|fri|sat|sun) [A-Za-z]{3} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4}') THEN timezone('UTC', try_strptime(substr(tw.created_at, 5), '%b %d %H:%M:%S %z %Y')) END AS parsed_at
    FROM tw LEFT JOIN sent s ON s.text = tw.text LEFT JOIN brand b ON b.text = tw.text
)
SELECT brand, category, count(*) AS complaints FROM fact_tweets WHERE sentiment_label = 'Negative' GROUP BY brand, category
