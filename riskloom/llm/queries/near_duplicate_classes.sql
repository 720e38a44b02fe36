WITH RECURSIVE split AS (
    SELECT
        doc_id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
), sets AS (
    SELECT
        doc_id,
        list_distinct([
            array_to_string(words[first:first + 3], ' ')
            FOR first IN generate_series(1, greatest(len(words) - 3, least(len(words), 1)))
        ]) AS shingles
    FROM split
), postings AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id, b.doc_id AS partner
    FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT reach.doc_id, links.partner FROM reach JOIN links ON links.doc_id = reach.reached
)
SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(reached) AS component_id, count(*) AS component_size
FROM sets JOIN reach USING (doc_id)
GROUP BY doc_id
