"""DuckDB equivalents of the queries in :mod:`cliplake.llm.queries` that can be fully expressed in SQL."""

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS steps
    FROM embeddings WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)),
scored AS (
    SELECT asking.vec_id AS query_id, offered.vec_id, list_dot_product(asking.steps, offered.steps)::BIGINT AS score
    FROM vectors asking JOIN vectors offered ON asking.vec_id != offered.vec_id WHERE asking.vec_id % 50 = 0)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS "rank", vec_id, score
FROM scored QUALIFY "rank" <= 5"""

RESAMPLED_DOCUMENTS_SQL = r"""
WITH RECURSIVE
texts AS (SELECT doc_id, text, false AS is_target FROM documents UNION ALL SELECT NULL, text, true FROM benchmark),
features AS (
    SELECT doc_id, is_target, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS word
    FROM texts),
words AS (SELECT word, hex(encode(word)) AS digits FROM features GROUP BY word),
divided AS (
    SELECT byte, byte AS remainder, 0 AS bits FROM range(256) bytes (byte)
    UNION ALL SELECT byte, xor(remainder >> 1, (remainder & 1) * 3988292384), bits + 1 FROM divided WHERE bits < 8),
buckets AS (
    SELECT word, xor(4294967295, list_reduce(
        list_transform(range(1, len(digits), 2), lambda i: ('0x' || digits[i:i + 1])::BIGINT),
        lambda crc, byte: xor(crc >> 8, remainders[(xor(crc, byte) & 255) + 1]), 4294967295)) % 10000 AS bucket
    FROM words, (SELECT list(remainder ORDER BY byte) AS remainders FROM divided WHERE bits = 8)),
counts AS (
    SELECT bucket, count(*) FILTER (is_target)::DOUBLE AS t, count(*) FILTER (NOT is_target)::DOUBLE AS s
    FROM features JOIN buckets USING (word) GROUP BY bucket),
gains AS (
    SELECT bucket, floor(1000 * ln((t + 1) * (sum(s) OVER () + 10000) / ((s + 1) * (sum(t) OVER () + 10000)))) AS gain
    FROM counts),
weighed AS (
    SELECT doc_id, count(gain) AS n_features, coalesce(sum(gain), 0)::BIGINT AS weight,
        weight + floor(-1000 * ln(-ln(
            (('0x' || sha256('2024:' || doc_id)[:8])::BIGINT + 0.5::DOUBLE) / 4294967296)))::BIGINT AS score
    FROM documents LEFT JOIN (FROM features JOIN buckets USING (word) JOIN gains USING (bucket)) USING (doc_id)
    GROUP BY doc_id),
drawn AS (
    SELECT doc_id, row_number() OVER (ORDER BY score DESC, doc_id) AS "rank" FROM weighed WHERE n_features >= 20
    QUALIFY "rank" <= 10 * count(*) OVER () // 100)
SELECT doc_id, n_features, weight, score, "rank" FROM weighed LEFT JOIN drawn USING (doc_id)"""
