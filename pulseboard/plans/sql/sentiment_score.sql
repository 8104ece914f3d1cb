WITH texts AS (SELECT DISTINCT text FROM tweet_rows WHERE text IS NOT NULL),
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
)
SELECT text, sentiment_score, CASE WHEN sentiment_score > 0 THEN 'Positive' WHEN sentiment_score < 0 THEN 'Negative' ELSE 'Neutral' END AS sentiment_label FROM sent
