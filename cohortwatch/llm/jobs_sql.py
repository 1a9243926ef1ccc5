"""DuckDB queries for the corpus job columns that can be expressed in SQL. Document ids must be unique."""

WORD = r"'[^\x20\x09-\x0D]+'"
LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

UNIGRAM_SCORES = f"""
WITH RECURSIVE checksums(doc_id, bits, crc) AS (
    SELECT doc_id, 0, 4294967295::BIGINT FROM documents
    UNION ALL
    SELECT doc_id, bits + 1,
           xor(crc >> 1, 3988292384 * (xor(crc, ascii((doc_id::VARCHAR)[bits // 8 + 1]) >> bits % 8) & 1))
    FROM checksums WHERE bits < 8 * length(doc_id::VARCHAR)
),
folds AS (SELECT doc_id, xor(arg_max(crc, bits), 4294967295) % 7 = 2 AS held_out FROM checksums GROUP BY doc_id),
tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all({LOWERCASE_TEXT}, {WORD}), ' ')) AS token
    FROM documents JOIN folds USING (doc_id)
),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, n
"""

SOURCE_SIZES = f"""
SELECT doc_id, len(regexp_extract_all(coalesce(text, ''), {WORD})) AS size,
       (sum(size) OVER (PARTITION BY source))::BIGINT AS source_size
FROM documents
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE split AS (SELECT doc_id, regexp_extract_all({LOWERCASE_TEXT}, {WORD}) AS words FROM documents),
placed AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS i FROM split),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, {", ".join(f"lead(word, {k}) OVER w" for k in range(1, 5))}) AS shingle
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY i) QUALIFY i <= greatest(n - 4, 1)
),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 85 * (x.n + y.n - common)
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""

RULE_STATISTICS = f"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, {WORD}) AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, {WORD})] AS lines
    FROM documents
),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS i FROM split),
windows AS (
    SELECT doc_id, i, word || {" || ".join(f"' ' || lead(word, {k}) OVER w" for k in range(1, 8))} AS run
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY i)
),
repeated AS (SELECT doc_id, i FROM windows QUALIFY count(run) OVER (PARTITION BY doc_id, run) > 1),
covered AS (SELECT doc_id, count(DISTINCT i + step) AS n FROM repeated, range(8) steps(step) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""
