-- uses: texts_without_punctuation, word_lists
SELECT id, array_to_string(list_filter(words, lambda word: NOT list_contains(stop_list, word)), ' ') AS content
FROM (
    SELECT
        id,
        regexp_extract_all(lower(content), '[^${space}]+') AS words,
        (SELECT list(word) FROM word_lists WHERE list_name = 'stop') AS stop_list
    FROM texts_without_punctuation
)
