"""DuckDB reference queries for the exact columns of some corpus reports, used in tests."""

_LOWER_TEXT_EXPR = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS_EXPR = (
    rf"regexp_extract_all({_LOWER_TEXT_EXPR}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

TEXT_COUNTS = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 3)) AS place,
        unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, len(words) - 3)]) AS phrase
    FROM texts
), repeats AS (
    SELECT doc_id, count(DISTINCT word) AS repeated FROM (
        SELECT doc_id, unnest(range(place, place + 5)) AS word
        FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1)
    ) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeated, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (doc_id)
"""

LICENSE_KEY_PHRASES = f"""
WITH texts AS (SELECT doc_id, {_WORDS_EXPR} AS words FROM documents),
places AS (
    SELECT doc_id, len(words) AS n_words,
        [i FOR i IN range(len(words)) IF words[i + 1:i + 2] = ['cc', 'by']] AS cc,
        [i FOR i IN range(len(words))
            IF words[i + 1:i + 3] = ['general', 'public', 'license']] AS gpl,
        [i FOR i IN range(len(words))
            IF words[i + 1:i + 3] = ['all', 'rights', 'reserved']] AS reserved,
        cc || gpl || reserved AS starts
    FROM texts
)
SELECT doc_id, n_words, len(starts) AS n_base,
    list_min(starts) AS first_word, list_max(starts) AS last_word,
    concat_ws(',', if(cc = [], NULL, 'cc-by'), if(gpl = [], NULL, 'gpl'),
        if(reserved = [], NULL, 'reserved')) AS base_labels
FROM places
"""

BENCHMARK_CONTAMINATION = f"""
WITH texts AS (SELECT doc_id, {_WORDS_EXPR} AS words FROM documents),
items AS (SELECT item_id, {_WORDS_EXPR} AS words, least(len(words), 13) AS span FROM benchmark),
item_windows AS (
    SELECT item_id, unnest(
        [array_to_string(words[i:i + span - 1], ' ') FOR i IN range(1, len(words) - span + 2)]
    ) AS phrase
    FROM items WHERE span > 0
), text_windows AS (
    SELECT doc_id, span, unnest(range(1, len(words) - span + 2)) AS place, unnest(
        [array_to_string(words[i:i + span - 1], ' ') FOR i IN range(1, len(words) - span + 2)]
    ) AS phrase
    FROM texts, (SELECT DISTINCT span FROM items WHERE span > 0)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS hit_words, count(DISTINCT item) AS hit_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM (
        SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + span)) AS word
        FROM text_windows JOIN item_windows USING (phrase)
    ) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit_words, 0) AS n_hit,
    coalesce(hit_items, 0) AS n_items, sha256(coalesce(listed, '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""

CONVERSATION_DIGESTS = """
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS speaker, coalesce(text, '') AS said
    FROM conversations
), joined AS (
    SELECT conv_id, count(*) AS n_turns,
        string_agg(speaker || chr(10) || said || chr(10), '' ORDER BY turn, speaker, said) AS whole,
        string_agg(if(speaker = 'assistant', said, ''), '' ORDER BY turn, speaker, said) AS learned
    FROM turns GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(whole) AS turns_sha256,
    length(learned) AS loss_chars, sha256(learned) AS loss_sha256
FROM joined
"""
