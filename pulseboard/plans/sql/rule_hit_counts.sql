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
wins AS (SELECT text, min(priority) AS priority FROM text_hits GROUP BY text),
per_text AS (
    SELECT h.text, h.priority, CASE WHEN h.priority = wn.priority THEN 1 ELSE 0 END AS won
    FROM text_hits h JOIN wins wn USING (text)
),
text_rows AS (SELECT text, count(*) AS n FROM tw GROUP BY text),
per_rule AS (
    SELECT p.priority, sum(t.n) AS matched, sum(t.n * p.won) AS won
    FROM per_text p JOIN text_rows t USING (text) GROUP BY p.priority
)
SELECT r.priority, r.brand, CAST(coalesce(p.matched, 0) AS BIGINT) AS matched, CAST(coalesce(p.won, 0) AS BIGINT) AS won,
       CAST(coalesce(p.matched, 0) - coalesce(p.won, 0) AS BIGINT) AS shadowed
FROM brand_rules r LEFT JOIN per_rule p USING (priority)
UNION ALL
SELECT NULL, 'Unknown', CAST(coalesce(sum(t.n), 0) AS BIGINT), CAST(coalesce(sum(t.n), 0) AS BIGINT), CAST(0 AS BIGINT)
FROM text_rows t WHERE t.text NOT IN (SELECT text FROM wins)
