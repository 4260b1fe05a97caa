-- All pairs that share a shingle, compared on the words themselves. A repeated id counts once, with its largest set.
WITH RECURSIVE worded AS MATERIALIZED (
    SELECT doc_id, row_number() OVER () AS row_no, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
    WHERE doc_id IS NOT NULL
), placed AS (
    SELECT row_no, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
), shingled AS MATERIALIZED (
    SELECT DISTINCT row_no, string_agg(word, ' ') OVER five_words AS shingle
    FROM placed
    WINDOW five_words AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(n_words - 4, 1)
), sets AS MATERIALIZED (
    SELECT doc_id, row_no, count(shingle) AS n_shingles
    FROM worded LEFT JOIN shingled USING (row_no)
    GROUP BY doc_id, row_no
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY n_shingles DESC) = 1
), members AS (
    SELECT doc_id, n_shingles, shingle FROM sets JOIN shingled USING (row_no)
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other
    FROM members AS a JOIN members AS b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 75 * (a.n_shingles + b.n_shingles - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM sets
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
FROM reached JOIN sets USING (doc_id)
GROUP BY doc_id, n_shingles
