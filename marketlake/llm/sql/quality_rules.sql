WITH texts AS (
    SELECT doc_id, lang, source, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(coalesce(text, ''), chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
triples AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER next || ' ' || lead(word, 2) OVER next AS triple
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW next AS (PARTITION BY doc_id ORDER BY place)
),
repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS repeated
    FROM (FROM triples WHERE triple IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1), range(3) AS steps(step)
    GROUP BY doc_id
),
measured AS (
    SELECT doc_id, lang, source,
        len(words) AS n_words,
        length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        length(regexp_replace(text, '[^#*$%&|<>]+', '', 'g')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(repeated, 0) AS n_repeat_words,
        len(lines) AS n_word_lines,
        length(regexp_replace(text, '[^A-Z]+', '', 'g')) AS n_capitals,
        n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
    FROM texts LEFT JOIN repeats USING (doc_id)
),
signals AS (
    SELECT doc_id, lang, source, signal.*, pow(1.01, round(ln(greatest(value, 1e-6)) / ln(1.01))) AS rounded
    FROM measured, LATERAL (VALUES
        (1, 'mean_word_length', word_chars / n_words, 0.1, 0.5, true),
        (2, 'symbols_per_word', n_symbols / n_words, 0.01, 0.04, false),
        (3, 'capital_share', n_capitals / word_chars, 0.005, 0.1, false),
        (4, 'repeated_line_share', n_dup_lines / n_word_lines, 0.05, 0.17, false),
        (5, 'repeated_word_share', n_repeat_words / n_words, 0.02, 0.15, false)
    ) AS signal(number, name, value, least_spread, widest_tail, two_sided)
    WHERE NOT base_failed
),
scoped AS (
    SELECT *, count(*) OVER peers AS documents, quantile_disc(rounded, [0.25, 0.75]) OVER peers AS quartiles
    FROM signals, LATERAL (VALUES (1, lang, source), (2, lang, NULL), (3, NULL, NULL)) AS scopes(scope, of_lang, of_source)
    WINDOW peers AS (PARTITION BY name, scope, of_lang, of_source)
),
compared AS (
    SELECT *,
        quantile_disc(
            if(rounded BETWEEN quartiles[1] - 3 * widest_tail AND quartiles[2] + 3 * widest_tail, rounded, NULL), [0.025, 0.975]
        ) OVER (PARTITION BY name, scope, of_lang, of_source) AS tails,
        greatest(quartiles[2] - quartiles[1], least_spread) AS spread
    FROM scoped
    WHERE documents >= 100 OR scope = 3
    QUALIFY scope = min(scope) OVER (PARTITION BY lang, source)
),
unusual AS (
    SELECT doc_id, string_agg(name, ',' ORDER BY number) AS names
    FROM compared
    WHERE value > quartiles[2] + 3 * greatest(spread, least(tails[2] - quartiles[2], widest_tail))
        OR two_sided AND value < quartiles[1] - 3 * greatest(spread, least(quartiles[1] - tails[1], widest_tail))
    GROUP BY doc_id
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    NOT base_failed AND names IS NULL AS kept,
    coalesce(names, '') AS outliers
FROM measured LEFT JOIN unusual USING (doc_id)
