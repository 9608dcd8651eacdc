"""DuckDB equivalents of the :mod:`tideledger.llm.queries` results that can be expressed in SQL."""

import string

_WORDS_CTE = rf"""
worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
)"""

NEAR_DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE {_WORDS_CTE},
sets AS (
    SELECT doc_id, if(
        len(words) < 2,
        words,
        list_distinct([words[place] || ' ' || words[place + 1] FOR place IN range(1, len(words))])
    ) AS shingles
    FROM worded
),
members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id AS a, b.doc_id AS b
    FROM members AS a JOIN members AS b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS other FROM sets
    UNION
    SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, len(shingles) AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sets JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
"""

# The end token is represented by a space, which cannot collide with any word.
WORD_FREQUENCY_SCORES = f"""
WITH {_WORDS_CTE},
folds AS (
    SELECT *, xor(4294967295, list_reduce(
        [ascii(digit)::BIGINT FOR digit IN split(doc_id::VARCHAR, '')],
        lambda crc, byte: list_reduce(range(8), lambda c, bit: xor(c >> 1, (c & 1) * 3988292384), xor(crc, byte)),
        4294967295
    )) % 7 = 2 AS held_out
    FROM worded
),
tokens AS (SELECT doc_id, held_out, unnest(list_append(words, ' ')) AS token FROM folds),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY ALL)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known,
       (SELECT sum(seen)::BIGINT FROM counts) AS train_tokens,
       sum(log10((coalesce(seen, 0) + 1) / (SELECT sum(seen + 1) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
"""
