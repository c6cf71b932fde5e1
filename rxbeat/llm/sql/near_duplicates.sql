WITH lowered AS (
    SELECT doc_id, [translate(word, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') FOR word IN words] AS w
    FROM document_words
    WHERE len(words) > 0
), shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(w[n:n + 3], ' ') FOR n IN generate_series(1, greatest(len(w) - 3, 1))]) AS shingle
    FROM lowered
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), intersections AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
), links AS (
    SELECT one, other
    FROM intersections JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 80 * (a.n_shingles + b.n_shingles - common)
), classes AS (
    WITH RECURSIVE reached (doc_id, member) AS (
        SELECT doc_id, doc_id FROM documents
        UNION
        SELECT doc_id, other FROM reached JOIN links ON one = member
    )
    SELECT doc_id, min(member) AS component_id FROM reached GROUP BY doc_id
)
SELECT doc_id, n_shingles, component_id, doc_id = component_id AS kept FROM sizes JOIN classes USING (doc_id)
