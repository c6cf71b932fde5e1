WITH windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS n,
           unnest([words[i:i + 2] FOR i IN range(1, len(words) - 1)]) AS w
    FROM document_words
), repeated AS (
    SELECT doc_id, n FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, w) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT n + step) AS n_repeat_words FROM repeated, range(3) AS steps (step) GROUP BY doc_id
), lines AS (
    SELECT *, [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS filled
    FROM document_words
)
SELECT doc_id,
       len(words) AS n_words,
       coalesce(list_sum([length(word) FOR word IN words]), 0)::BIGINT AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(filled) - len(list_distinct(filled)) AS n_dup_lines,
       coalesce(n_repeat_words, 0) AS n_repeat_words,
       n_words < 50 OR 100 * coalesce(covered.n_repeat_words, 0) > 50 * n_words AS base_failed
FROM lines LEFT JOIN covered USING (doc_id)
