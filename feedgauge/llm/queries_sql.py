"""DuckDB reference implementations of the corpus queries, covering the parts that can be expressed in SQL."""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

EXACT_DEDUP_SQL = r"""
WITH contents AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content FROM documents
)
SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
    doc_id = min(doc_id) OVER equal AS kept, sha256(content) AS text_sha256
FROM contents WINDOW equal AS (PARTITION BY content)
"""

ARCHIVE_ROUND_TRIP_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
    FROM pages
), records AS (
    SELECT *, strlen(payload) >= 100 AND page_id > first_id AS is_revisit FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
    CASE WHEN is_revisit THEN 'revisit' ELSE 'response' END AS record_type,
    CASE WHEN is_revisit THEN first_id END AS refers_to
FROM records
"""

JACCARD_JOIN_SQL = f"""
WITH RECURSIVE lowered AS (
    SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents
), worded AS (
    SELECT doc_id, {_WORDS_SQL} AS words FROM lowered
), sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[start:start + 2], ' ')
        FOR start IN range(1, least(len(words), greatest(len(words) - 2, 1)) + 1)
    ]) AS shingles
    FROM worded
), postings AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT one.doc_id, other.doc_id AS partner
    FROM postings AS one JOIN postings AS other ON one.shingle = other.shingle AND one.doc_id <> other.doc_id
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 90 * (one.size + other.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS member FROM sets
    UNION
    SELECT reached.doc_id, links.partner FROM reached JOIN links ON links.doc_id = reached.member
)
SELECT doc_id, len(shingles) AS n_shingles,
    (SELECT min(member) FROM reached WHERE reached.doc_id = sets.doc_id) AS component_id
FROM sets
"""

# The columns of ``quality_thresholds`` that do not depend on the labels.
QUALITY_COUNTS_SQL = rf"""
WITH parts AS (
    SELECT doc_id, coalesce(text, '') AS content, {_WORDS_SQL} AS words,
        [line FOR line IN string_split(content, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 3)) AS start,
        unnest([array_to_string(words[place:place + 4], ' ') FOR place IN range(1, len(words) - 3)]) AS passage
    FROM parts
), repeated AS (
    SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest(range(start, start + 5)) AS place FROM repeated)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(content, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(content, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM parts LEFT JOIN covered USING (doc_id)
"""

FILL_IN_MIDDLE_ROUND_TRIP_SQL = r"""
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS content, regexp_extract_all(content, '[^\n]*\n|[^\n]+') AS lines,
        len(lines) AS n, [('0x' || sha256('7:' || doc_id)[8 * k + 1:8 * k + 8])::BIGINT FOR k IN range(4)] AS draws
    FROM documents
), parts AS (
    SELECT *, list_sort([draws[1] % (n + 1), draws[2] % (n + 1)]) AS cuts,
        coalesce(array_to_string(lines[1:cuts[1]], ''), '') AS prefix,
        coalesce(array_to_string(lines[cuts[1] + 1:cuts[2]], ''), '') AS middle,
        coalesce(array_to_string(lines[cuts[2] + 1:n], ''), '') AS suffix,
        CASE WHEN content = '' OR regexp_matches(content, '<[PSM]>') THEN 'plain'
            WHEN draws[4] % 100 < 50 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
)
SELECT doc_id, n, form, CASE WHEN form <> 'plain' THEN length(prefix) END AS prefix_chars,
    CASE WHEN form <> 'plain' THEN length(middle) END AS middle_chars,
    sha256(CASE form WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
        WHEN 'spm' THEN '<S>' || suffix || '<P>' || prefix || '<M>' || middle ELSE content END) AS output_sha256,
    sha256(content) AS restored_sha256
FROM parts
"""
