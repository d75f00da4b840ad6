"""DuckDB reference SQL used to validate the results of some queries. Only suitable for small tables."""

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 4, 1) + 1), lambda place: array_to_string(words[place:place + 4], ' ')
    )) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS common
    FROM shingles one JOIN shingles other USING (shingle) GROUP BY ALL
), links AS (
    SELECT a, b FROM shared JOIN sizes one ON one.doc_id = a JOIN sizes other ON other.doc_id = b
    WHERE 100 * common >= 85 * (one.n_shingles + other.n_shingles - common)
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, b FROM reachable JOIN links ON a = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reachable USING (doc_id) GROUP BY doc_id, n_shingles
"""

# Texts are hex-encoded (two characters per byte) so they can be sliced at any byte offset. A 51-word substring has a
# minimal core, from the last byte of its first word to the first byte of its 51st, and can extend up to the adjacent words.
REPEATED_PASSAGES_SQL = """
WITH spelled AS (
    SELECT doc_id, hex(encode(coalesce(text, ''))) AS digits, strlen(coalesce(text, '')) AS n_bytes FROM documents
), word_bytes AS (
    SELECT doc_id, place, place - row_number() OVER (PARTITION BY doc_id ORDER BY place) AS word
    FROM (SELECT doc_id, unnest(range(n_bytes)) AS place, unnest(regexp_extract_all(digits, '..')) AS byte FROM spelled)
    WHERE byte NOT IN ('09', '0A', '0B', '0C', '0D', '20')
), cores AS (
    SELECT doc_id, coalesce(lag(max(place) + 1) OVER words, 0) AS earliest, max(place) AS start,
        lead(min(place) + 1, 50) OVER words AS stop, lead(min(place), 51) OVER words AS latest
    FROM word_bytes GROUP BY doc_id, word WINDOW words AS (PARTITION BY doc_id ORDER BY word)
), wordy AS (
    SELECT doc_id, flatten(list(list_transform(range(earliest, start + 1), lambda i: [i, stop])
        || list_transform(range(stop + 1, coalesce(latest, n_bytes) + 1), lambda j: [start, j]))) AS spans
    FROM cores JOIN spelled USING (doc_id) WHERE stop IS NOT NULL GROUP BY doc_id
), spanned AS (
    SELECT doc_id, digits, list_concat(list_transform(range(n_bytes - 399), lambda i: [i, i + 400]),
        list_filter(coalesce(spans, []), lambda s: s[2] - s[1] < 400)) AS spans
    FROM spelled LEFT JOIN wordy USING (doc_id)
), windows AS (
    SELECT doc_id, unnest(spans) AS span,
        unnest(list_transform(spans, lambda s: md5_number(substr(digits, 2 * s[1] + 1, 2 * (s[2] - s[1]))))) AS name
    FROM spanned
), repeats AS (
    SELECT doc_id, span[1] AS start, span[2] AS stop FROM windows QUALIFY count(*) OVER (PARTITION BY name) > 1
), gaps AS (
    SELECT doc_id, start, lag(stop) OVER (PARTITION BY doc_id ORDER BY start) AS previous_stop,
        max(stop) OVER (PARTITION BY doc_id) AS last_stop
    FROM repeats WHERE stop - start = 400 QUALIFY previous_stop IS NULL OR previous_stop < start
), remains AS (
    SELECT doc_id, n_bytes, count(start) AS n_spans, concat(
        string_agg(digits[2 * coalesce(previous_stop, 0) + 1:2 * start], '' ORDER BY start),
        substr(digits, 2 * coalesce(max(last_stop), 0) + 1)) AS kept
    FROM spelled LEFT JOIN gaps USING (doc_id) GROUP BY doc_id, n_bytes, digits
), covered AS (
    SELECT doc_id, sum(gained)::BIGINT AS bytes FROM (
        SELECT doc_id, greatest(0, stop - greatest(start, max(stop) OVER (
            PARTITION BY doc_id ORDER BY start, stop ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))) AS gained
        FROM repeats
    ) GROUP BY doc_id
)
SELECT doc_id, n_bytes, n_bytes - length(kept) // 2 AS n_removed, n_spans, sha256(unhex(kept)) AS kept_sha256,
    bytes IS NOT NULL AS has_repeated_passage, coalesce(bytes, 0) AS repeated_passage_bytes
FROM remains LEFT JOIN covered USING (doc_id)
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest,
        CASE WHEN payload_bytes >= 1000 THEN nullif(max(page_id) OVER (PARTITION BY html), page_id) END AS refers_to
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM payloads
"""

PHRASE_COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM documents
), occurrences AS (
    SELECT lang, unnest(list_transform(range(1, len(words) - size + 2), lambda i: words[i:i + size - 1])) AS words
    FROM (SELECT *, unnest(range(1, 6)) AS size FROM pieces)
), frequent AS (
    SELECT lang, words, count(*) AS f FROM occurrences GROUP BY ALL HAVING f >= 100
), totals AS (
    SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang
), cuts AS (
    SELECT whole.lang, array_to_string(whole.words, ' ') AS phrase, whole.f AS a, head.f AS l, rest.f AS r, n,
        (1000::HUGEINT * a * n // (l::HUGEINT * r))::BIGINT AS score, cut
    FROM (SELECT *, unnest(range(1, len(words))) AS cut FROM frequent) whole
    JOIN frequent head ON head.lang = whole.lang AND head.words = whole.words[:cut]
    JOIN frequent rest ON rest.lang = whole.lang AND rest.words = whole.words[cut + 1:]
    JOIN totals ON totals.lang = whole.lang
    QUALIFY row_number() OVER (PARTITION BY whole.lang, phrase ORDER BY score, cut) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, * EXCLUDE (lang)
FROM cuts
WHERE NOT EXISTS (
    FROM cuts longer
    WHERE longer.lang = cuts.lang AND longer.a = cuts.a AND longer.phrase != cuts.phrase
        AND contains(' ' || longer.phrase || ' ', ' ' || cuts.phrase || ' ')
)
QUALIFY rank <= 2000
"""

INFILLING_EXAMPLES_SQL = """
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[A-Za-z]+|[^A-Za-z]') AS units,
        len(units) AS n,
        list_transform([1, 9, 17, 25], lambda i: ('0x' || substr(sha256(concat('1:', doc_id)), i, 8))::BIGINT) AS h
    FROM documents
), parts AS (
    SELECT doc_id, whole, n, least(h[1] % (n + 1), h[2] % (n + 1)) AS a, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS b,
        CASE WHEN whole = '' OR regexp_matches(whole, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
             WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form,
        coalesce(array_to_string(units[1:a], ''), '') AS before,
        coalesce(array_to_string(units[a + 1:b], ''), '') AS middle,
        coalesce(array_to_string(units[b + 1:n], ''), '') AS after
    FROM drawn
)
SELECT doc_id, n, form,
    if(form = 'plain', NULL, length(before)) AS prefix_chars, if(form = 'plain', NULL, length(middle)) AS middle_chars,
    sha256(CASE form WHEN 'psm' THEN concat('<P>', before, '<S>', after, '<M>', middle)
        WHEN 'spm' THEN concat('<S>', after, '<P>', before, '<M>', middle) ELSE whole END) AS output_sha256,
    sha256(whole) AS restored_sha256
FROM parts
"""
