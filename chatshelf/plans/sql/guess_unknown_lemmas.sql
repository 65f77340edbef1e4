-- uses: clean_messages
WITH examples AS (
    SELECT word, lemma, len(list_filter(range(1, length(word) + 1), lambda n: word[:n] = lemma[:n])) AS stem
    FROM (SELECT word, arg_min(lemma, parse_no) AS lemma FROM word_forms GROUP BY word)
),
rules AS (
    SELECT right(word, n) AS ending, length(word) - stem AS cut, lemma[stem + 1:] AS added, count(*) AS support
    FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS n FROM examples)
    WHERE n BETWEEN cut AND length(word)
    GROUP BY ending, cut, added
    HAVING support >= 3
    QUALIFY row_number() OVER (PARTITION BY ending ORDER BY support DESC, cut, added) = 1
),
unknown_words AS (
    SELECT word, count(*) AS occurrences
    FROM (SELECT unnest(regexp_extract_all(lower(content), '[^${space}]+')) AS word FROM clean_messages)
    WHERE word NOT IN (SELECT word FROM word_forms)
    GROUP BY word
)
SELECT word, occurrences, coalesce(left(word, length(word) - cut) || added, word) AS lemma, coalesce(support, 0) AS support
FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS n FROM unknown_words)
LEFT JOIN rules ON ending = right(word, n) AND cut < length(word)
QUALIFY row_number() OVER (PARTITION BY word ORDER BY length(ending) DESC NULLS LAST) = 1
