-- Every pair of documents that shares a shingle is compared, which suits small tables only.
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(lower(text), '[^\s\v\pZ\x85]+') AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
               range(greatest(len(words) - 4, 1)),
               lambda start: array_to_string(words[start + 1:start + 5], ' '))) AS shingle
    FROM split
    WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT one.doc_id, other.doc_id AS other_id
    FROM sized AS one JOIN sized AS other USING (shingle)
    WHERE one.doc_id <> other.doc_id
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 5 * count(*) >= 4 * (one.size + other.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS reached_id FROM documents
    UNION
    SELECT reached.doc_id, other_id FROM reached JOIN links ON links.doc_id = reached_id
)
SELECT doc_id, min(reached_id) AS class_id,
       (SELECT count(*) FROM links WHERE links.doc_id = reached.doc_id) AS n_links
FROM reached
GROUP BY doc_id
