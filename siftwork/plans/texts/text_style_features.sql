SELECT text_id,
       len(list_distinct(regexp_extract_all(text, '[[:punct:]]')))::INTEGER AS n_punctuation,
       len(regexp_extract_all(text, '[\p{L}\p{N}_]+'))::INTEGER AS n_words,
       len([
           piece FOR piece IN regexp_split_to_array(text, '[.!?][[:space:]]') IF regexp_matches(piece, '[\p{L}\p{N}_]')
       ])::INTEGER AS n_sentences,
       n_words / nullif(n_sentences, 0) AS words_per_sentence
FROM (SELECT text_id, coalesce(body, '') AS text FROM labelled_texts)
