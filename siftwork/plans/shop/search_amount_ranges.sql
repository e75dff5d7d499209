WITH pieces AS (
    SELECT phrase_id, lower(phrase) AS text, unnest(regexp_split_to_array(phrase, '[\s\p{Z}]+')) AS token
    FROM search_phrases
), amounts AS (
    SELECT phrase_id, min(token::DOUBLE) AS smallest, max(token::DOUBLE) AS largest,
           regexp_matches(text, 'greater|more|above') AS upward,
           regexp_matches(text, 'less|under|below|within') AS downward,
           CASE WHEN count(*) = 2 THEN 'span' WHEN upward = downward THEN 'budget'
                WHEN upward THEN 'floor' ELSE 'ceiling' END AS kind,
           CASE WHEN contains(text, 'sale') THEN 'sale_price'
                WHEN regexp_matches(text, 'price|cost|fare|rate|value') THEN 'price'
                WHEN regexp_matches(text, 'discount|rebate|concession') THEN 'totaldiscount'
                WHEN contains(text, 'net') THEN 'sale_price' ELSE 'price' END AS named_measure
    FROM pieces
    WHERE regexp_full_match(token, '[0-9]+')
    GROUP BY phrase_id, text
)
SELECT phrase_id,
       CASE kind WHEN 'budget' THEN 'price' ELSE named_measure END AS measure,
       CASE kind WHEN 'budget' THEN 0.8 * smallest WHEN 'ceiling' THEN NULL ELSE smallest END AS low,
       CASE kind WHEN 'floor' THEN NULL ELSE largest END AS high
FROM amounts
