"""Brute-force DuckDB SQL reference implementations of the deterministic corpus queries, used in tests."""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), originals AS (
    SELECT *, CASE WHEN payload_bytes >= 100 THEN min(page_id) OVER (PARTITION BY payload_digest) END AS first_id
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN page_id > first_id THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN page_id > first_id THEN first_id END AS refers_to
FROM originals
"""

_LOWER_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_SPACED_WORDS = rf"regexp_extract_all({_LOWER_TEXT}, '[^\x20\x09-\x0D]+')"

BENCHMARK_OVERLAP = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item_id, {_ALPHANUMERIC_WORDS} AS words, least(len(words), 10) AS width FROM benchmark
), windows AS (
    SELECT item_id, width,
           unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS run
    FROM items WHERE width > 0
), runs AS (
    SELECT row_no, unnest(range(1, len(words) - width + 2)) AS first_word,
           unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS run
    FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM windows)) AS width FROM docs)
), hits AS (
    SELECT row_no, count(DISTINCT word_no) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM (SELECT *, unnest(range(first_word, first_word + width)) AS word_no FROM runs JOIN windows USING (run))
    GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(item_ids, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (row_no)
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE sets AS MATERIALIZED (
    SELECT doc_id, list_distinct([
        array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 4, least(len(words), 1)) + 1)
    ]) AS shingles
    FROM (SELECT doc_id, {_SPACED_WORDS} AS words FROM documents)
), members AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS linked_id
    FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reach AS (
    SELECT doc_id, doc_id AS reached_id FROM sets
    UNION
    SELECT reach.doc_id, linked_id FROM reach JOIN links ON links.doc_id = reached_id
)
SELECT doc_id, len(shingles) AS n_shingles, min(reached_id) AS component_id, doc_id = min(reached_id) AS kept
FROM sets JOIN reach USING (doc_id)
GROUP BY doc_id, n_shingles
"""

# CRC-32 is computed bitwise, least significant bit of each byte first, with the reflected polynomial 0xEDB88320.
IMPORTANCE_SAMPLE = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents
), features AS MATERIALIZED (
    SELECT row_no, unnest(words) AS word FROM docs
    UNION ALL SELECT NULL, unnest({_ALPHANUMERIC_WORDS}) FROM benchmark
), spelled AS (
    SELECT word, [bits[xor(i, 7) + 1]::BIGINT FOR i IN range(len(bits))] AS bits
    FROM (SELECT DISTINCT word, encode(word)::BIT::VARCHAR AS bits FROM features)
), hashed AS MATERIALIZED (
    SELECT row_no, bucket FROM features JOIN (
        SELECT word, xor(4294967295, list_reduce(
            [4294967295] || bits, lambda crc, b: xor(crc >> 1, (xor(crc, b) & 1) * 3988292384)
        )) % 10000 AS bucket
        FROM spelled
    ) USING (word)
), counts AS (
    SELECT bucket, count(row_no)::DOUBLE AS s, (count(*) - count(row_no))::DOUBLE AS t FROM hashed GROUP BY bucket
), gains AS (
    SELECT bucket, floor(1000 * ln((t + 1) * (sum(s) OVER () + 10000) / ((s + 1) * (sum(t) OVER () + 10000)))) AS gain
    FROM counts
), scored AS (
    SELECT doc_id, len(words) AS n_features, coalesce(mean_gain, 0) AS weight,
           ('0x' || sha256(concat('2024:', doc_id))[:8])::BIGINT::DOUBLE AS h,
           weight + floor(-1000 * ln(-ln((h + 0.5) / 4294967296)))::BIGINT AS score
    FROM docs LEFT JOIN (
        SELECT row_no, floor(sum(gain) / count(*))::BIGINT AS mean_gain
        FROM hashed JOIN gains USING (bucket) GROUP BY row_no
    ) USING (row_no)
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY n_features >= 20 ORDER BY score DESC, doc_id) AS place,
           count(*) OVER (PARTITION BY n_features >= 20) // 10 AS drawn
    FROM scored
)
SELECT doc_id, n_features, weight, score, CASE WHEN n_features >= 20 AND place <= drawn THEN place END AS rank
FROM placed
"""
