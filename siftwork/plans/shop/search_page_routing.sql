SELECT phrase_id,
       CASE WHEN contains(lower(phrase), 'change') THEN 'Exchange'
            WHEN regexp_matches(lower(phrase), 'deliver|status|bring|hand over') THEN 'Delivery'
            WHEN contains(lower(phrase), 'wish') THEN 'Wishlist' END AS page
FROM search_phrases
