"""Brute-force DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

NEAR_DUPLICATES = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 3, 1) + 1), lambda place: array_to_string(words[place : place + 3], ' ')
    )) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM worded LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT one.doc_id AS one, other.doc_id AS other, count(*) AS common
    FROM shingles one JOIN shingles other USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 80 * (a.n_shingles + b.n_shingles - common)
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n_shingles
"""

HIGHEST_INNER_PRODUCTS = """
WITH quantized AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS integers
    FROM embeddings
    WHERE len(embedding) > 0 AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT asking.vec_id AS query_id, asked.vec_id, list_dot_product(asking.integers, asked.integers)::BIGINT AS score
    FROM quantized asking JOIN quantized asked ON asking.vec_id <> asked.vec_id
    WHERE asking.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scored QUALIFY rank <= 5
"""

SOURCE_DIVERGENCES = r"""
WITH named AS (
    SELECT row_number() OVER () AS document, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), uses AS (
    SELECT document, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM named
), kept AS (
    SELECT lang, term, count(*)::HUGEINT AS uses FROM uses GROUP BY ALL HAVING count(DISTINCT document) >= 30
), in_lang AS (
    SELECT lang, term, 1 + 1000000000 * (uses + 5) // sum(uses + 5) OVER (PARTITION BY lang) AS q FROM kept
), groups AS (
    SELECT DISTINCT lang, source FROM named
), counted AS (
    SELECT lang, source, term, q, count(document)::HUGEINT AS uses
    FROM groups JOIN in_lang USING (lang) LEFT JOIN uses USING (lang, source, term) GROUP BY ALL
), in_group AS (
    SELECT *, 1 + 1000000000 * (uses + 5) // sum(uses + 5) OVER (PARTITION BY lang, source) AS p FROM counted
), distances AS (
    SELECT lang, one.source, other.source AS item, sum(abs(one.p - other.p)) AS value
    FROM in_group one JOIN in_group other USING (lang, term) GROUP BY ALL
), pairs AS (
    SELECT lang, one.source, other.source AS item FROM groups one JOIN groups other USING (lang)
    WHERE one.source <> other.source
), listed AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0)::BIGINT AS value
    FROM pairs LEFT JOIN distances USING (lang, source, item)
    UNION ALL
    SELECT lang, source, 'term', term, (p - q)::BIGINT FROM in_group WHERE uses > 0 AND p > q
)
SELECT *, (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INTEGER AS rank
FROM listed QUALIFY part = 'pair' OR rank <= 50
"""

TOP_COLLOCATIONS = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
    )), '[^\x20\x09]+') AS words
    FROM documents
), phrases AS (
    SELECT lang, unnest(list_transform(range(1, len(words) - size + 2), lambda k: words[k : k + size - 1])) AS words
    FROM pieces, range(1, 4) AS sizes(size)
), counts AS (
    SELECT lang, words, count(*) AS f FROM phrases GROUP BY ALL
), candidates AS (
    SELECT lang, words, f AS a FROM counts WHERE len(words) > 1 AND f >= 10
), inner_parts AS (
    SELECT lang, unnest([words[1:2], words[2:3]]) AS words, a FROM candidates WHERE len(words) = 3
), cuts AS (
    SELECT lang, words, a, unnest(range(1, len(words))) AS k FROM candidates short
    WHERE NOT EXISTS (
        FROM inner_parts long WHERE long.lang = short.lang AND long.words = short.words AND 100 * long.a >= 50 * short.a
    )
), scored AS (
    SELECT cuts.lang, array_to_string(cuts.words, ' ') AS phrase, a, head.f AS l, rest.f AS r,
           (1000000::HUGEINT * a * a // (head.f::HUGEINT * rest.f))::BIGINT AS score
    FROM cuts
    JOIN counts head ON head.lang = cuts.lang AND head.words = cuts.words[:k]
    JOIN counts rest ON rest.lang = cuts.lang AND rest.words = cuts.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.words ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""
