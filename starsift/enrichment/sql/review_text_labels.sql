SELECT review_id, stars,
    CASE WHEN positive AND negative THEN 'mixed' WHEN positive THEN 'positive' WHEN negative THEN 'negative'
         WHEN words IS NOT NULL THEN 'neutral' END AS sentiment,
    CASE WHEN list_max(mentions) = 0 THEN 'otro'
         WHEN words IS NOT NULL THEN ['comida', 'servicio', 'precio', 'ambiente', 'producto', 'experiencia_general']
            [list_position(mentions, list_max(mentions))] END AS topic,
    coalesce((stars >= 4 AND sentiment = 'negative') OR (stars <= 2 AND sentiment = 'positive'), false)
        AS is_inconsistent
FROM (
    SELECT *,
        list_has_any(words, ['good', 'great', 'excellent', 'lovely', 'delicious', 'friendly']) AS positive,
        list_has_any(words, ['bad', 'awful', 'terrible', 'bland', 'dirty', 'rude']) AS negative,
        [len([word FOR word IN words IF list_contains(topic_words, word)]) FOR topic_words IN [
            ['food', 'meal', 'menu'], ['service', 'staff', 'waiter'], ['price', 'deal', 'bill'],
            ['music', 'decor', 'room'], ['product', 'item'], ['visit', 'experience']
        ]] AS mentions
    FROM (SELECT review_id, stars, regexp_extract_all(lower(review_text), '\pL+') AS words FROM silver_review)
)
