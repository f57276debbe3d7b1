"""Brute-force DuckDB reference implementations of the SQL-expressible ``llm.queries``, using no library code."""

_ASCII_LOWER_SQL = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

_DOCS_CTE = """
docs AS MATERIALIZED (SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS text FROM documents)"""

# Requires a ``links`` CTE of edges between row numbers, in both directions and with a self-loop for every row.
_REACHABILITY_CTE = """
reached(row_no, other) AS (
    SELECT * FROM links UNION SELECT r.row_no, l.other FROM reached r JOIN links l ON r.other = l.row_no)"""

_CONTAMINATION_WORDS_SQL = rf"regexp_extract_all({_ASCII_LOWER_SQL.format('text')}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"


def _word_windows_sql(table: str, width: int) -> str:
    """Build SQL selecting each word's ``pos`` in its row and ``ahead``, up to ``width`` words starting there."""
    return f"""
    SELECT row_no, pos,
           list(word) OVER (PARTITION BY row_no ORDER BY pos
                            ROWS BETWEEN CURRENT ROW AND {width - 1} FOLLOWING) AS ahead
    FROM (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS pos FROM {table})"""


BENCHMARK_CONTAMINATION = f"""WITH {_DOCS_CTE},
worded AS MATERIALIZED (SELECT row_no, doc_id, {_CONTAMINATION_WORDS_SQL} AS words FROM docs),
items AS (SELECT item_id::VARCHAR AS item_id, {_CONTAMINATION_WORDS_SQL} AS words, least(len(words), 13) AS width FROM benchmark),
windows AS MATERIALIZED (
    SELECT item_id, width, array_to_string(words[pos:pos + width - 1], ' ') AS quote
    FROM (SELECT *, unnest(range(1, len(words) - width + 2)) AS pos FROM items WHERE len(words) > 0)),
places AS (
    SELECT row_no, pos, array_to_string(ahead[:width], ' ') AS quote
    FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM windows)) AS width
          FROM ({_word_windows_sql("worded", 13)}))
    WHERE len(ahead) >= width),
hits AS (
    SELECT row_no, count(DISTINCT word) AS hit, list_sort(list_distinct(list(item_id))) AS ids
    FROM (SELECT row_no, item_id, unnest(range(pos, pos + width)) AS word FROM places JOIN windows USING (quote))
    GROUP BY ALL)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
       sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM worded LEFT JOIN hits USING (row_no)"""

REPEATED_LINES = rf"""WITH {_DOCS_CTE},
lines AS MATERIALIZED (
    SELECT *, regexp_replace({_ASCII_LOWER_SQL.format("line")}, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS key
    FROM (SELECT row_no, doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS pos
          FROM (SELECT *, string_split(text, chr(10)) AS parts FROM docs))),
common AS (
    SELECT key, max(doc_id) AS keeper, true AS repeated FROM (SELECT DISTINCT key, doc_id FROM lines)
    WHERE length(key) >= 20 GROUP BY key HAVING count(*) >= 3),
judged AS (
    SELECT *, (repeated AND doc_id IS DISTINCT FROM keeper) IS TRUE AS dropped FROM lines LEFT JOIN common USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY row_no, doc_id"""

URL_VERDICTS = f"""WITH
rules(rule_host, rule_path, ruling) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
           ('com', '/fr/', 'allow'), ('com', '/de/', 'block')),
located AS (
    SELECT row_number() OVER () AS row_no, page_id,
           if(contains(url, '://'), substr(url, strpos(url, '://') + 3), '') AS rest,
           {_ASCII_LOWER_SQL.format("regexp_split_to_array(rest, '[/?#]')[1]")} AS host,
           regexp_split_to_array(substr(rest, length(host) + 1), '[?#]')[1] AS path
    FROM pages)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(ruling, 'allow') AS verdict
FROM located LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY length(rule) DESC) = 1"""

SIMILAR_EMBEDDINGS = f"""WITH RECURSIVE
vectors AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, vec_id, label, embedding::DOUBLE[] AS v FROM embeddings),
usable AS MATERIALIZED (
    SELECT * FROM vectors
    WHERE len(list_filter(v, lambda x: isfinite(x))) = len(v) AND len(list_filter(v, lambda x: x <> 0)) > 0),
alike AS MATERIALIZED (
    SELECT a.row_no, b.row_no AS other, list_cosine_similarity(a.v, b.v) AS cosine
    FROM usable a JOIN usable b ON a.label = b.label AND len(a.v) = len(b.v)),
links AS MATERIALIZED (SELECT row_no, other FROM alike WHERE cosine >= 0.98 UNION SELECT row_no, row_no FROM vectors),
{_REACHABILITY_CTE}
SELECT own.vec_id, (SELECT count(*) - 1 FROM links WHERE links.row_no = own.row_no) AS n_links,
       min(met.vec_id) AS component_id, own.vec_id IS NOT DISTINCT FROM component_id AS kept
FROM vectors own JOIN reached USING (row_no) JOIN vectors met ON met.row_no = other GROUP BY own.row_no, own.vec_id"""

NEAR_DUPLICATES = rf"""WITH RECURSIVE {_DOCS_CTE},
worded AS (SELECT row_no, regexp_extract_all({_ASCII_LOWER_SQL.format("text")}, '[^ \t-\r]+') AS words FROM docs),
sets AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY row_no) AS size
    FROM (SELECT DISTINCT row_no, array_to_string(ahead, ' ') AS shingle
          FROM ({_word_windows_sql("worded", 5)}) WHERE len(ahead) = 5 OR pos = 1)),
links AS MATERIALIZED (
    SELECT a.row_no, b.row_no AS other FROM sets a JOIN sets b USING (shingle)
    GROUP BY a.row_no, b.row_no, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
    UNION SELECT row_no, row_no FROM docs),
{_REACHABILITY_CTE}
SELECT own.doc_id, (SELECT count(*) FROM sets WHERE sets.row_no = own.row_no) AS n_shingles,
       min(met.doc_id) AS component_id, own.doc_id IS NOT DISTINCT FROM component_id AS kept
FROM docs own JOIN reached USING (row_no) JOIN docs met ON met.row_no = other GROUP BY own.row_no, own.doc_id"""
