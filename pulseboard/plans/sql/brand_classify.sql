WITH texts AS (SELECT DISTINCT text FROM tweet_rows WHERE text IS NOT NULL),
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
)
SELECT text, brand, category FROM brand
