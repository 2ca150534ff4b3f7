WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
), shingles AS (
    SELECT DISTINCT doc_id,
        concat_ws(' ', word, lead(word, 1) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w, lead(word, 4) OVER w) AS shingle
    FROM placed
    WINDOW w AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 4, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS left_id, b.doc_id AS right_id, count(*) AS overlap
    FROM shingles AS a JOIN shingles AS b USING (shingle)
    GROUP BY ALL
), links AS (
    SELECT left_id, right_id
    FROM shared JOIN sizes AS a ON a.doc_id = left_id JOIN sizes AS b ON b.doc_id = right_id
    WHERE 100 * overlap >= 80 * (a.n_shingles + b.n_shingles - overlap)
), reachable AS (
    SELECT doc_id, doc_id AS other_id FROM documents
    UNION
    SELECT doc_id, right_id FROM reachable JOIN links ON other_id = left_id
)
SELECT doc_id, n_shingles, min(other_id) AS component_id FROM sizes JOIN reachable USING (doc_id) GROUP BY ALL
