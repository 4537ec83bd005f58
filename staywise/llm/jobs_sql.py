"""DuckDB reference queries for the corpus job results that can be expressed in SQL."""

from staywise.llm.quality_rules import STOP_WORDS

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_STOP_WORDS_SQL = ", ".join(f"'{word}', '{word.capitalize()}'" for word in STOP_WORDS)

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), marked AS (
    SELECT *, if(payload_bytes >= 100, nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id), NULL) AS first
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(first IS NULL, 'response', 'revisit') AS record_type,
    first AS refers_to
FROM marked
"""

QUALITY_RULE_VERDICTS = rf"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text, {_WORDS_SQL} AS words,
        [line FOR line IN string_split(coalesce(text, ''), chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), phrases AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER own || ' ' || lead(word, 2) OVER own AS phrase
    FROM placed WINDOW own AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM phrases WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS place FROM repeated) GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
        word_chars / greatest(n_words, 1) AS mean_word_length,
        n_symbols / greatest(n_words, 1) AS symbol_ratio,
        len([word FOR word IN words IF list_contains([{_STOP_WORDS_SQL}], word)]) / greatest(n_words, 1) AS stop_word_ratio,
        n_repeat_words / greatest(n_words, 1) AS repeat_word_ratio,
        n_dup_lines / greatest(len(lines), 1) AS dup_line_ratio,
        len([line FOR line IN lines IF regexp_matches(line, '^[[:space:]]*[-*•‣◦][[:space:]]')])
            / greatest(len(lines), 1) AS bullet_line_ratio,
        len([line FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)[[:space:]]*$')])
            / greatest(len(lines), 1) AS ellipsis_line_ratio
    FROM split LEFT JOIN covered USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed AND mean_word_length BETWEEN 3 AND 12 AND symbol_ratio <= 0.1 AND stop_word_ratio >= 0.02
        AND dup_line_ratio <= 0.5 AND bullet_line_ratio <= 0.9 AND ellipsis_line_ratio <= 0.3 AS kept,
    mean_word_length, symbol_ratio, stop_word_ratio, repeat_word_ratio, dup_line_ratio, bullet_line_ratio,
    ellipsis_line_ratio
FROM measured
"""
