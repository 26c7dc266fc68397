"""Equivalent DuckDB queries for the corpus jobs that can be fully expressed in SQL."""

EXACT_COPIES = r"""
WITH normalized AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text
    FROM documents)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = keep_id AS kept, sha256(text) AS text_sha256
FROM normalized WINDOW copies AS (PARTITION BY text)
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id,
           payload_bytes >= 100 AND page_id <> first_id AS revisits
    FROM pages)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN revisits THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN revisits THEN first_id END AS refers_to
FROM payloads
"""

REPEATED_PASSAGES = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
words AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
           generate_subscripts(words, 1) AS place
    FROM split),
passages AS (
    SELECT *, place + 34 <= n_words AS whole, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING) AS passage
    FROM words),
starts AS (
    SELECT doc_id, place, word, whole AND count(*) OVER (PARTITION BY passage) > 1 AS repeats
    FROM passages),
marked AS (
    SELECT *, bool_or(repeats) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN 34 PRECEDING AND CURRENT ROW) AS removed
    FROM starts)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""

SPELLING_VARIANTS = r"""
WITH RECURSIVE words AS (
    SELECT translate(run, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS word,
           count(*) AS n
    FROM (SELECT unnest(regexp_extract_all(text, '[A-Za-z\x{C0}-\x{FF}]+')) AS run FROM documents)
    GROUP BY word HAVING length(word) >= 5 AND n >= 3),
gaps AS (
    SELECT word, place, left(word, place) || substr(word, place + 2) AS rest
    FROM (SELECT word, unnest(range(length(word))) AS place FROM words)),
pairs AS (
    SELECT a.word, b.word AS near FROM gaps a JOIN gaps b USING (place, rest)
    WHERE a.word <> b.word
    UNION SELECT word, rest FROM gaps
    UNION SELECT rest, word FROM gaps),
neighbours AS (
    SELECT pairs.word, count(*) AS n_near, first(near ORDER BY n DESC, near) AS best,
           max(n) AS best_n
    FROM pairs JOIN words ON near = words.word GROUP BY pairs.word),
formed AS (
    SELECT word, if(best_n >= 2 * n, best, NULL) AS form, n, coalesce(n_near, 0) AS n_near,
           if(best_n >= 2 * n, best_n, NULL) AS form_n
    FROM words LEFT JOIN neighbours USING (word)),
rooted AS (
    SELECT word, word AS root FROM formed WHERE form IS NULL
    UNION ALL SELECT formed.word, root FROM formed JOIN rooted ON form = rooted.word)
SELECT word, form, root, n, n_near, form_n FROM formed JOIN rooted USING (word)
"""

FILTER_INTERACTIONS = r"""
WITH RECURSIVE orders AS (
    SELECT '' AS filter_order
    UNION ALL SELECT filter_order || letter
    FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) letters(letter)
    WHERE NOT contains(filter_order, letter)),
texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents),
judged AS (
    SELECT part, quality, toxic, list_filter([
        if(len(words) < 200, 'A', NULL),
        if(100 * len(list_distinct(words)) < 50 * len(words), 'B', NULL),
        if(100 * len(regexp_extract_all(body, '[A-Z]')) > 3 * length(body), 'C', NULL),
        if(regexp_matches(body, '[#$%&*|]'), 'D', NULL),
        if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', NULL)
    ], lambda letter: letter IS NOT NULL) AS failed
    FROM texts LEFT JOIN labels USING (doc_id)),
steps AS (
    SELECT *, list_contains(failed, filter_order[step]) AS fails,
           coalesce(list_min([strpos(filter_order, letter) FOR letter IN failed]), 6) AS goes_at
    FROM (SELECT *, count(*) AS docs FROM judged GROUP BY ALL), orders, range(1, 6) numbers(step)
    WHERE length(filter_order) = 5),
counted AS (
    SELECT part, filter_order, step::INTEGER AS step,
           sum(if(goes_at > step, docs, 0))::BIGINT AS kept,
           sum(if(goes_at = step, docs, 0))::BIGINT AS removed,
           sum(if(fails AND goes_at < step, docs, 0))::BIGINT AS redundant,
           sum(if(fails AND len(failed) = 1, docs, 0))::BIGINT AS unique_fails,
           sum(if(goes_at = step AND quality = 1, docs, 0))::BIGINT AS good_lost,
           sum(if(goes_at = step AND toxic = 1, docs, 0))::BIGINT AS toxic_lost
    FROM steps GROUP BY part, filter_order, steps.step)
SELECT *, (sum(removed) OVER (PARTITION BY part, filter_order[step]))::BIGINT AS shapley
FROM counted
"""
