"""DuckDB reference queries that verify near-duplicate detection by brute force and importance sampling bit for bit."""

# Connected components: label each of `nodes` with the smallest reachable id. `links` must contain both directions.
_COMPONENTS = """
reached(id, other) AS (
    SELECT id, id FROM nodes
    UNION SELECT links.a, reached.other FROM reached JOIN links ON links.b = reached.id
),
components AS (SELECT id, min(other) AS component_id FROM reached GROUP BY id)"""

SHINGLE_DUPLICATES = rf"""
WITH RECURSIVE
split AS (
    SELECT doc_id AS id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT id, unnest([array_to_string(words[i:i + 2], ' ') FOR i IN range(1, greatest(len(words) - 1, 2))])
        AS shingle
    FROM split WHERE len(words) > 0
),
nodes AS (SELECT id, count(DISTINCT shingle) AS size FROM split LEFT JOIN shingles USING (id) GROUP BY id),
shared AS (SELECT x.id AS a, y.id AS b, count(*) AS n FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL),
links AS (
    SELECT a, b FROM shared JOIN nodes x ON x.id = a JOIN nodes y ON y.id = b
    WHERE 100 * n >= 90 * (x.size + y.size - n)
), {_COMPONENTS}
SELECT id AS doc_id, size AS n_shingles, component_id FROM split JOIN nodes USING (id) JOIN components USING (id)
"""

EMBEDDING_DUPLICATES = f"""
WITH RECURSIVE
nodes AS (SELECT vec_id AS id FROM embeddings),
usable AS (
    SELECT vec_id AS id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0
),
links AS (
    SELECT x.id AS a, y.id AS b FROM usable x JOIN usable y USING (label)
    WHERE x.id <> y.id AND list_cosine_similarity(x.vector, y.vector) >= 0.98
), {_COMPONENTS}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE a = id) AS n_links, component_id, id = component_id AS kept
FROM components
"""

# 3988292384 is the reflected CRC-32 polynomial; each byte is processed least significant bit first.
IMPORTANCE_DRAW = r"""
WITH
words AS (
    SELECT doc_id, in_target, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    )) AS word
    FROM (SELECT doc_id, false AS in_target, text FROM documents UNION ALL SELECT NULL, true, text FROM benchmark)
),
spelt AS (SELECT word, encode(word)::BIT AS bits FROM (SELECT DISTINCT word FROM words)),
hashed AS (
    SELECT word, xor(4294967295, list_reduce(
        [4294967295] || [get_bit(bits, xor(n, 7)::INT)::BIGINT FOR n IN range(bit_length(bits))],
        lambda state, digit: xor(state >> 1, (xor(state, digit) & 1) * 3988292384)
    )) % 10000 AS bucket
    FROM spelt
),
features AS (SELECT doc_id, in_target, bucket FROM words JOIN hashed USING (word)),
totals AS (
    SELECT bucket, count_if(NOT in_target)::DOUBLE AS s, count_if(in_target)::DOUBLE AS t FROM features GROUP BY bucket
),
gains AS (
    SELECT bucket, floor(1000 * ln((t + 1) * (sum(s) OVER () + 10000) / ((s + 1) * (sum(t) OVER () + 10000)))) AS gain
    FROM totals
),
weighed AS (
    SELECT doc_id, count(gain) AS n_features, coalesce(sum(gain), 0)::BIGINT AS weight,
        (('0x' || sha256('2024:' || doc_id)[:8])::BIGINT + 0.5::DOUBLE) / 4294967296 AS uniform
    FROM documents LEFT JOIN features USING (doc_id) LEFT JOIN gains USING (bucket) GROUP BY doc_id
),
scored AS (SELECT doc_id, n_features, weight, weight + floor(-1000 * ln(-ln(uniform)))::BIGINT AS score FROM weighed),
drawn AS (
    SELECT doc_id, row_number() OVER (ORDER BY score DESC, doc_id) AS rank FROM scored WHERE n_features >= 20
    QUALIFY rank <= 10 * count(*) OVER () // 100
)
SELECT * FROM scored LEFT JOIN drawn USING (doc_id)
"""
