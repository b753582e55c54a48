WITH split AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(whole, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), phrases AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS start,
        unnest([array_to_string(words[i : i + 2], ' ') FOR i IN range(1, len(words) - 1)]) AS phrase
    FROM split
), repeated AS (
    SELECT doc_id, start FROM phrases QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT start + step) AS n_covered FROM repeated, range(3) AS steps(step) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n_covered, 0) AS n_repeat_words,
    n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
    NOT base_failed AND word_chars BETWEEN 2 * n_words AND 12 * n_words AND 10 * n_symbols <= n_words
        AND 2 * n_dup_lines < len(lines) AND 2 * len(regexp_extract_all(whole, '\p{Lu}')) <= word_chars
        AND 2 * len(regexp_extract_all(whole, '[^\p{L}\p{M}\x20\x09-\x0D]')) <= word_chars AS kept
FROM split LEFT JOIN covered USING (doc_id)
