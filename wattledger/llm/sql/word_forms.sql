WITH RECURSIVE counted AS (
    SELECT word, count(*) AS n FROM word_occurrences GROUP BY word HAVING n >= 5 AND length(word) >= 6
), shortened AS (
    SELECT word, place, word[:place - 1] || word[place + 1:] AS rest
    FROM counted, unnest(generate_series(1, length(word))) AS places(place)
), near AS (
    SELECT one.word, other.word AS other
    FROM shortened AS one JOIN shortened AS other USING (place, rest)
    WHERE one.word != other.word
    UNION
    SELECT unnest([shortened.word, rest]), unnest([rest, shortened.word])
    FROM shortened JOIN counted ON counted.word = rest
), commonest AS (
    SELECT near.word, count(*) AS n_near, first(other ORDER BY n DESC, other) AS best, max(n) AS best_n
    FROM near JOIN counted ON counted.word = other
    GROUP BY near.word
), formed AS (
    SELECT word, IF(best_n >= 5 * n, best, NULL) AS form, n, coalesce(n_near, 0) AS n_near,
           IF(best_n >= 5 * n, best_n, NULL) AS form_n
    FROM counted LEFT JOIN commonest USING (word)
), rooted AS (
    SELECT word, word AS root FROM formed WHERE form IS NULL
    UNION ALL
    SELECT formed.word, root FROM formed JOIN rooted ON rooted.word = form
)
SELECT word, form, root, n, n_near, form_n FROM formed JOIN rooted USING (word)
