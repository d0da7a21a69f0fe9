"""DuckDB statements for the corpus reports that SQL can state. The tests compare them."""

TEXTS_WITHOUT_BOILERPLATE = r"""
WITH lines AS (
    SELECT doc_id, source, text IS NULL AS is_null,
        unnest(string_split(coalesce(text, ''), chr(10))) AS line,
        generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS line_no
    FROM documents
), trimmed AS (
    SELECT *, regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS content FROM lines
), judged AS (
    SELECT *,
        count(DISTINCT doc_id) OVER (PARTITION BY source, content) AS n_pages,
        count(DISTINCT doc_id) OVER (PARTITION BY source) AS n_host_pages,
        content <> '' AND n_pages >= 4 AND n_pages / n_host_pages > 0.01 AS goes
    FROM trimmed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_removed_lines,
    CASE WHEN NOT is_null THEN
        coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT goes), '')
    END AS text
FROM judged
GROUP BY doc_id, is_null
"""

_LOWERED = "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_TERMS = rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')"

BEST_DOCUMENTS = f"""
WITH postings AS (
    SELECT doc_id, term, count(*) AS tf
    FROM (SELECT doc_id, unnest({_TERMS}) AS term FROM documents)
    GROUP BY doc_id, term
), sized AS (
    SELECT *, sum(tf) OVER (PARTITION BY doc_id) AS n, count(*) OVER (PARTITION BY term) AS df,
        (SELECT count(DISTINCT doc_id) FROM postings) AS n_documents, sum(tf) OVER () AS n_terms
    FROM postings
), scored AS (
    SELECT item_id, doc_id, sum(
        floor(1000 * ln((2 * n_documents + 2) / (2 * df + 1)))::BIGINT
        * (1000000000 * tf // (1000 * tf + 8 * (100 - 90 + 90 * n * n_documents // n_terms)))
    )::BIGINT AS score
    FROM sized JOIN (SELECT DISTINCT item_id, unnest({_TERMS}) AS term FROM benchmark) USING (term)
    GROUP BY item_id, doc_id
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank,
    doc_id, score
FROM scored
WHERE score > 0
QUALIFY rank <= 10
"""

STRONGEST_COLLOCATIONS = rf"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(
        unnest(regexp_split_to_array({_LOWERED}, '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM documents
), counts AS (
    SELECT lang, words, count(*) AS f
    FROM (
        SELECT lang, unnest([words[i : i + k - 1] FOR i IN range(1, len(words) - k + 2)]) AS words
        FROM (SELECT *, unnest([1, 2, 3]) AS k FROM pieces)
    )
    GROUP BY lang, words
), candidates AS (
    SELECT * FROM counts WHERE len(words) > 1 AND f >= 10
), inner_pairs AS (
    SELECT lang, unnest([words[1:2], words[2:3]]) AS words, f FROM candidates WHERE len(words) = 3
), cuts AS (
    SELECT c.*, unnest(range(1, len(c.words))) AS k
    FROM candidates c
    ANTI JOIN inner_pairs p ON p.lang = c.lang AND p.words = c.words AND 100 * p.f >= 50 * c.f
), weakest AS (
    SELECT c.lang, array_to_string(c.words, ' ') AS phrase, c.f AS a, head.f AS l, rest.f AS r,
        (1000000::HUGEINT * c.f * c.f // (head.f::HUGEINT * rest.f))::BIGINT AS score
    FROM cuts c
    JOIN counts head ON head.lang = c.lang AND head.words = c.words[1:k]
    JOIN counts rest ON rest.lang = c.lang AND rest.words = c.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM weakest JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""

EMBEDDING_GROUPS = """
WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
        AND len([x FOR x IN embedding IF x <> 0]) > 0
), links AS (
    SELECT one.vec_id, other.vec_id AS other_id
    FROM usable one JOIN usable other
        ON one.vec_id <> other.vec_id AND list_cosine_similarity(one.vector, other.vector) >= 0.95
), reached AS (
    SELECT vec_id, vec_id AS other_id FROM embeddings
    UNION
    SELECT reached.vec_id, links.other_id FROM reached JOIN links ON links.vec_id = reached.other_id
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
    min(other_id) AS component_id, vec_id = min(other_id) AS kept, 1::DOUBLE AS audited_recall
FROM reached
GROUP BY vec_id
"""
