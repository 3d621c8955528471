SELECT review_id, product_id, rating, len(hits) > 0 AS needs_response, array_to_string(hits, ',') AS matched_keywords
FROM (
    SELECT
        *,
        [lower(w) FOR w IN regexp_extract_all(concat(review_title, ' ', review_text), '[\pL\pN]+')
            IF regexp_full_match(w, '[A-Za-z]+')]
            AS words,
        [keyword FOR keyword IN ['broken', 'refund', 'terrible'] IF list_contains(words, keyword)] AS hits
    FROM raw_reviews
)
