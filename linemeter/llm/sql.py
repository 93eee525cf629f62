"""DuckDB SQL reference implementations of selected operators, used to verify results in tests."""

REPEATED_PASSAGES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
positions AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS phrase, count(*) OVER ahead = 13 AS is_whole
    FROM positions
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
),
judged AS (
    SELECT *, is_whole AND min(doc_id) OVER (PARTITION BY phrase) < doc_id AS is_repeat FROM windows
),
marked AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS gone
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""

COMMON_LINES_SQL = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM (SELECT doc_id, unnest(lines) AS line, unnest(range(len(lines))) AS place FROM split)
),
marked AS (
    SELECT *, key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS gone FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (gone) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT gone), ''))
           AS kept_sha256
FROM marked
GROUP BY doc_id
"""

PHRASE_COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM documents, unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\x0A-\x0D]')) AS split(piece)
),
counts AS (
    SELECT lang, words, count(*) AS a
    FROM (SELECT lang,
                 unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS words
          FROM pieces, range(1, 5) AS sizes(size))
    GROUP BY ALL HAVING a >= 30
),
nested AS (
    SELECT lang, words[first:last] AS words, max(a) AS longer
    FROM counts, range(1, 5) AS firsts(first), range(1, 5) AS lasts(last)
    WHERE first < last AND last <= len(counts.words) AND last - first + 1 < len(counts.words)
    GROUP BY 1, 2
),
scored AS (
    SELECT whole.lang, array_to_string(whole.words, ' ') AS phrase, whole.a,
           head.a AS l, tail.a AS r,
           (2000000::HUGEINT * whole.a // (head.a + tail.a))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS cut
          FROM counts LEFT JOIN nested USING (lang, words)
          WHERE 100 * coalesce(longer, 0) < 80 * a) AS whole
    JOIN counts AS head ON head.lang = whole.lang AND head.words = whole.words[:cut]
    JOIN counts AS tail ON tail.lang = whole.lang AND tail.words = whole.words[cut + 1:]
    QUALIFY row_number() OVER (PARTITION BY whole.lang, phrase ORDER BY score, cut) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""

RANKED_SEARCH_SQL = r"""
WITH terms AS (
    SELECT is_item, id, term, count(*) AS tf
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark),
         unnest(regexp_extract_all(
             translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
             '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS split(term)
    GROUP BY ALL
),
postings AS (
    SELECT id AS doc_id, term, tf, count(DISTINCT id) OVER () AS documents,
           count(*) OVER (PARTITION BY term) AS df,
           floor(1000 * ln((2 * documents + 2) / (2 * df + 1)))::BIGINT AS w,
           75 + 25 * sum(tf) OVER (PARTITION BY id) * documents // sum(tf) OVER () AS m
    FROM terms WHERE NOT is_item
),
scores AS (
    SELECT items.id AS item_id, doc_id,
           sum(items.tf * w * (1000000000 * p.tf // (1000 * p.tf + 12 * m::BIGINT)))::BIGINT
               AS score
    FROM terms AS items JOIN postings AS p USING (term)
    WHERE is_item GROUP BY ALL HAVING score > 0
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank,
       doc_id, score
FROM scores
QUALIFY rank <= 20
"""
