"""Reference implementations of selected corpus jobs in plain DuckDB SQL, run against views of their input tables."""

EXACT_DUPLICATE_GROUPS = """
SELECT doc_id,
       max(doc_id) OVER same_text AS keep_id,
       count(*) OVER same_text AS group_size,
       doc_id = max(doc_id) OVER same_text AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same_text AS (PARTITION BY coalesce(text, ''))
"""

BENCHMARK_MATCHES = r"""
WITH uses AS (
    SELECT is_item, id, term, count(*) AS tf
    FROM (SELECT false, doc_id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
             AS texts(is_item, id, text),
         unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                   '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS terms(term)
    GROUP BY ALL
), postings AS (
    SELECT id AS doc_id, term, tf,
           count(*) OVER (PARTITION BY term) AS df,
           sum(tf) OVER (PARTITION BY id) AS length,
           count(DISTINCT id) OVER () AS n_documents,
           sum(tf) OVER () AS total_length
    FROM uses
    WHERE NOT is_item
), scores AS (
    SELECT item.id AS item_id, doc_id,
           sum(item.tf * floor(1000 * ln((2 * n_documents + 2) / (2 * df + 1)))::BIGINT
               * (1000000000 * postings.tf
                  // (1000 * postings.tf + 12 * (75 + 25 * length * n_documents // total_length))))::BIGINT AS score
    FROM uses AS item JOIN postings USING (term)
    WHERE item.is_item
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank, doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 20
"""

SHARED_LINE_REMOVAL = r"""
WITH lines AS (
    SELECT doc_id, number, line,
           translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM documents, unnest(string_split(coalesce(text, ''), chr(10))) WITH ORDINALITY AS split(line, number)
), judged AS (
    SELECT *,
           length(key) >= 40 AND count(DISTINCT doc_id) OVER same_key >= 5 AND doc_id < max(doc_id) OVER same_key
               AS dropped
    FROM lines
    WINDOW same_key AS (PARTITION BY key)
)
SELECT doc_id,
       count(*) AS n_lines,
       count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged
GROUP BY doc_id
"""
