WITH tw AS (SELECT row_number() OVER () AS rid, text FROM tweet_rows WHERE inbound AND text IS NOT NULL),
texts AS (SELECT DISTINCT text FROM tw),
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
unknown AS (SELECT rid, text FROM tw WHERE text NOT IN (SELECT text FROM text_hits)),
toks AS (SELECT DISTINCT rid, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}]+')) AS token FROM unknown),
c AS (SELECT token, count(*) AS tweets FROM toks GROUP BY token)
SELECT CAST(row_number() OVER (ORDER BY tweets DESC, token COLLATE "binary" ASC) AS INTEGER) AS rank, token, tweets
FROM c QUALIFY rank <= 100
