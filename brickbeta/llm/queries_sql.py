"""Reference implementations of the deduplication queries in plain SQL (DuckDB dialect), not designed to scale."""

_WORDS = r"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"
_LOWER_CASE = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)


def _build_components_cte(table: str, id_column: str) -> str:
    """Build the ``components`` CTE: each row's smallest reachable id over the symmetric edges ``links(a, b)``."""
    return f"""
reached(id, other) AS (
    SELECT {id_column}, {id_column} FROM {table} UNION SELECT id, b FROM reached JOIN links ON other = a
),
components AS (SELECT id AS {id_column}, min(other) AS component_id, min(other) = id AS kept FROM reached GROUP BY id)"""


REPEATED_PASSAGES = f"""
WITH texts AS (SELECT doc_id, {_WORDS.format(text="text")} AS listed FROM documents),
words AS (SELECT doc_id, generate_subscripts(listed, 1) AS place, unnest(listed) AS word FROM texts),
windows AS (
    SELECT doc_id, place, sha256(string_agg(word, ' ') OVER ahead) AS content FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    QUALIFY count(*) OVER ahead = 50
),
copied AS (SELECT doc_id, place FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY content)),
covered AS (SELECT doc_id, unnest(range(place, place + 50)) AS place FROM copied),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM words ANTI JOIN covered USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(listed) AS n_words, n_words - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)"""

NEAR_DUPLICATE_TEXTS = f"""
WITH RECURSIVE texts AS (SELECT doc_id, {_WORDS.format(text=_LOWER_CASE)} AS listed FROM documents),
words AS (SELECT doc_id, generate_subscripts(listed, 1) AS place, unnest(listed) AS word FROM texts),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER ahead = 5 OR place = 1
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT x.doc_id AS a, y.doc_id AS b FROM sized x JOIN sized y USING (shingle)
    GROUP BY a, b, x.size, y.size HAVING 100 * count(*) >= 85 * (x.size + y.size - count(*))
),
{_build_components_cte("documents", "doc_id")}
SELECT doc_id, count(shingle) AS n_shingles, component_id, kept
FROM components LEFT JOIN shingles USING (doc_id) GROUP BY ALL"""

NEAR_DUPLICATE_VECTORS = f"""
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0
),
links AS (
    SELECT x.vec_id AS a, y.vec_id AS b FROM usable x JOIN usable y USING (label)
    WHERE a <> b AND list_cosine_similarity(x.vector, y.vector) >= 0.98
),
{_build_components_cte("embeddings", "vec_id")}
SELECT vec_id, count(b) AS n_links, component_id, kept FROM components LEFT JOIN links ON vec_id = a GROUP BY ALL"""
