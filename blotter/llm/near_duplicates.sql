-- Every document with its links and the least id that they lead to, by comparing the shingles themselves.
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
sets AS (
    SELECT doc_id, list_distinct(list_transform(
        range(1, 1 + least(len(words), greatest(len(words) - 4, 1))),
        lambda place: array_to_string(words[place : place + 4], ' ')
    )) AS shingles
    FROM split
),
postings AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT one.doc_id, other.doc_id AS partner
    FROM postings AS one JOIN postings AS other ON one.shingle = other.shingle AND one.doc_id <> other.doc_id
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))
),
reached (doc_id, origin) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT partner, origin FROM reached JOIN links USING (doc_id) WHERE origin < partner
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, coalesce(n_links, 0) AS n_links
FROM sets
JOIN (SELECT doc_id, min(origin) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
LEFT JOIN (SELECT doc_id, count(*) AS n_links FROM links GROUP BY doc_id) USING (doc_id)
