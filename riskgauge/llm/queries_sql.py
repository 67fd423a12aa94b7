"""DuckDB reference SQL for the corpus queries that do not need a fitted model."""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE worded AS (
  SELECT doc_id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x20\x09-\x0D]+') AS words
  FROM documents
), sets AS (
  SELECT doc_id, list_distinct([
    array_to_string(words[i:i + 4], ' ')
    FOR i IN generate_series(1, greatest(len(words) - 4, least(len(words), 1)))]) AS shingles
  FROM worded
), members AS (
  SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
  SELECT a.doc_id, b.doc_id AS other
  FROM members a JOIN members b USING (shingle)
  GROUP BY a.doc_id, b.doc_id, a.size, b.size
  HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), reached AS (
  SELECT doc_id, doc_id AS other FROM documents
  UNION
  SELECT r.doc_id, l.other FROM reached r JOIN links l ON l.doc_id = r.other
)
SELECT doc_id, len(shingles) AS n_shingles, component_id
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY 1) USING (doc_id)
"""

TEXTS_WITHOUT_BOILERPLATE = r"""
WITH split AS (
  SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
  FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents)
), lines AS (
  SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content FROM split
), sites AS (
  SELECT source, count(*) AS site_pages FROM documents GROUP BY 1
), judged AS (
  SELECT l.*, content <> '' AND line_pages >= 5 AND line_pages / site_pages > 0.01 AS dropped
  FROM (
    SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, content) AS line_pages FROM lines
  ) l JOIN sites s ON l.source IS NOT DISTINCT FROM s.source
)
SELECT d.doc_id, d.source,
  CASE WHEN count(line) > 0
    THEN coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '') END AS text,
  count(line) AS n_lines,
  count(*) FILTER (dropped) AS n_dropped_lines
FROM documents d LEFT JOIN judged USING (doc_id)
GROUP BY d.doc_id, d.source
"""

# Expects an ``occurrences`` relation with one ``word`` per row. Candidate pairs are found by
# joining single-character deletions to whole words or to other deletions.
SPELLING_VARIANT_CTES = """
words AS (
  SELECT word, count(*) AS n FROM occurrences WHERE length(word) >= 5 GROUP BY 1 HAVING n >= 3
), deletions AS (
  SELECT word, n, i, word[:i - 1] || word[i + 1:] AS rest
  FROM (SELECT *, unnest(generate_series(1, length(word))) AS i FROM words)
), indels AS (
  SELECT d.word, w.word AS other FROM deletions d JOIN words w ON d.rest = w.word
), near AS (
  SELECT a.word, b.word AS other FROM deletions a JOIN deletions b USING (rest, i)
  WHERE a.word <> b.word
  UNION SELECT word, other FROM indels
  UNION SELECT other, word FROM indels
), best AS (
  SELECT near.word, count(*) AS n_near, max(o.n) AS best_n,
    first(other ORDER BY o.n DESC, other) AS best
  FROM near JOIN words o ON o.word = other GROUP BY 1
), formed AS (
  SELECT word, n, coalesce(n_near, 0) AS n_near,
    CASE WHEN best_n >= 2 * n THEN best END AS form,
    CASE WHEN best_n >= 2 * n THEN best_n END AS form_n
  FROM words LEFT JOIN best USING (word)
), rooted AS (
  SELECT word, word AS root FROM formed WHERE form IS NULL
  UNION ALL
  SELECT f.word, r.root FROM formed f JOIN rooted r ON f.form = r.word
)
SELECT word, form, root, n, n_near, form_n FROM formed JOIN rooted USING (word)
"""

LOWER_CASE_WORDS = r"""
SELECT doc_id, unnest(regexp_extract_all(
  translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
  '[a-z\x{C0}-\x{FF}]+')) AS word
FROM documents
"""

SPELLING_GROUPS = (
    f"WITH RECURSIVE occurrences AS ({LOWER_CASE_WORDS}), {SPELLING_VARIANT_CTES}"
)
