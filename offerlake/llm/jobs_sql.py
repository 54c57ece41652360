"""Brute-force DuckDB reference queries for the corpus jobs."""

_VALID_VECTORS_CTE = """
usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
)"""

NEAREST_VECTORS_SQL = f"""
WITH {_VALID_VECTORS_CTE},
pairs AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_distance(q.vector, c.vector) AS score
    FROM usable q JOIN usable c ON q.vec_id <> c.vec_id AND len(q.vector) = len(c.vector)
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id)::INTEGER AS rank, vec_id, score
FROM pairs QUALIFY rank <= 10
"""

VECTOR_CLUSTERS_SQL = f"""
WITH RECURSIVE {_VALID_VECTORS_CTE},
links AS (
    SELECT a.vec_id AS a, b.vec_id AS b
    FROM usable a JOIN usable b ON a.label = b.label AND len(a.vector) = len(b.vector)
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.93
),
reach(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION SELECT vec_id, b FROM reach JOIN links ON other = a
)
SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links,
       min(other) AS component_id, min(other) = vec_id AS kept
FROM reach GROUP BY vec_id
"""

DOCUMENT_CLUSTERS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
placed AS (
    SELECT doc_id, len(words) AS total, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(
        ' ', word, lead(word, 1) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w, lead(word, 4) OVER w
    ) AS shingle
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(total - 4, 1)
),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
common AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
),
links AS (
    SELECT a, b FROM common JOIN sizes x ON a = x.doc_id JOIN sizes y ON b = y.doc_id
    WHERE 100 * common.n >= 85 * (x.n + y.n - common.n)
),
reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, b FROM reach JOIN links ON other = a
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""

_NORMALIZED_WORDS_EXPR = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
)"""

BENCHMARK_HITS_SQL = f"""
WITH split AS (SELECT doc_id, {_NORMALIZED_WORDS_EXPR} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item_id, {_NORMALIZED_WORDS_EXPR} AS words FROM benchmark),
windows AS (
    SELECT item_id, least(len(words), 10) AS size,
           unnest([array_to_string(words[i : i + 9], ' ') FOR i IN range(1, greatest(len(words) - 8, 2))]) AS run
    FROM items WHERE len(words) > 0
),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
ahead AS (
    SELECT doc_id, place,
           list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM placed
),
runs AS (
    SELECT doc_id, place, size, array_to_string(words[: size], ' ') AS run
    FROM ahead, (SELECT DISTINCT size FROM windows)
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id))) AS ids
    FROM (SELECT doc_id, item_id, unnest(range(place, place + size)) AS word FROM runs JOIN windows USING (size, run))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
       sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (doc_id)
"""

# Builds the prefix trie from the table spoken (conv_id, turns), where turns is a list of (role, text).
TRIE_NODES_CTE = """
members AS (
    SELECT conv_id, depth, turns[: depth] AS node, turns[: greatest(depth - 1, 0)] AS parent, depth = len(turns) AS ends
    FROM spoken, unnest(range(len(turns) + 1)) AS levels(depth)
),
nodes AS (
    SELECT node, parent, depth, min(conv_id) AS conv_id, count(*) AS n_convs,
           coalesce(string_agg(conv_id, ',' ORDER BY conv_id) FILTER (ends), '') AS ending
    FROM members GROUP BY ALL
),
linked AS (
    SELECT n.*, (SELECT p.conv_id FROM nodes p WHERE p.node = n.parent AND n.depth > 0) AS parent_conv_id,
           (SELECT count(*) FROM nodes c WHERE c.parent = n.node AND c.depth > 0) AS n_children
    FROM nodes n
),
subtrees AS (
    SELECT node[: top] AS node, count(*) FILTER (n_children = 0) AS n_leaves,
           coalesce(sum((n_convs - 1) * length(node[-1].text)), 0)::BIGINT AS saved_tokens
    FROM linked, unnest(range(depth + 1)) AS levels(top) GROUP BY 1
)
SELECT conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, sha256(ending) AS ends_sha256
FROM linked JOIN subtrees USING (node)
"""

CONVERSATION_PREFIXES_SQL = f"""
WITH spoken AS (
    SELECT conv_id, list({{role: coalesce(role, ''), text: coalesce(text, '')}} ORDER BY turn NULLS FIRST) AS turns
    FROM conversations GROUP BY conv_id
),
{TRIE_NODES_CTE}
"""

FILTER_STEPS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
judged AS (
    SELECT doc_id, part, concat(
        if(len(words) < 100, 'A', ''),
        if(100 * len(list_distinct(words)) < 80 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(body, '[A-Z]')) > 10 * length(body), 'C', ''),
        if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')
    ) AS fails
    FROM texts
),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x),
steps AS (
    SELECT concat(a.x, b.x, c.x, d.x, e.x) AS filter_order, unnest([1, 2, 3, 4, 5]) AS step
    FROM letters a, letters b, letters c, letters d, letters e WHERE list_unique([a.x, b.x, c.x, d.x, e.x]) = 5
),
applied AS (
    SELECT *, filter_order[step] AS letter, contains(fails, letter) AS failing,
           translate(fails, left(filter_order, step - 1), '') <> fails AS gone, failing AND NOT gone AS here
    FROM judged LEFT JOIN labels USING (doc_id), steps
)
SELECT part, filter_order, step, letter AS filter, count(*) FILTER (NOT failing AND NOT gone) AS kept,
       count(*) FILTER (here) AS removed, count(*) FILTER (failing AND gone) AS redundant,
       count(*) FILTER (fails = letter) AS unique_fails, count(*) FILTER (here AND quality = 1) AS good_lost,
       count(*) FILTER (here AND toxic = 1) AS toxic_lost,
       (sum(count(*) FILTER (here)) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM applied GROUP BY part, filter_order, step, letter
"""
