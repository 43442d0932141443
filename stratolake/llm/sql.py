"""Brute-force DuckDB versions of the corpus queries expressible in SQL, run on the raw data."""

NEAREST_VECTORS = """
    WITH vectors AS (
        SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
        FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
    scores AS (
        SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
        FROM vectors q JOIN vectors c ON q.vec_id % 50 = 0 AND c.vec_id <> q.vec_id)
    SELECT query_id,
        row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
        vec_id, score
    FROM scores QUALIFY rank <= 5"""

QUALITY_LEDGER = r"""
    WITH texts AS (
        SELECT doc_id, coalesce(text, '') AS body,
            regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
            [l FOR l IN split(body, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
        FROM documents),
    windows AS (
        SELECT doc_id, place, word = lag(word) OVER in_order AS stutters,
            list(word) OVER (in_order ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS words
        FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts)
        WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)),
    repeated AS (
        FROM windows WHERE len(words) = 8 QUALIFY count(*) OVER (PARTITION BY doc_id, words) > 1),
    covered AS (SELECT DISTINCT doc_id, place + step FROM repeated, range(8) steps(step)),
    measures AS (
        SELECT doc_id, len(words) AS n_words,
            length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
            len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
            len(lines) - len(list_distinct(lines)) AS n_dup_lines,
            (SELECT count(*) FROM covered WHERE doc_id = texts.doc_id) AS n_repeat_words,
            (SELECT count(*) FROM windows WHERE doc_id = texts.doc_id AND stutters) AS n_stutters,
            len(lines) AS n_lines,
            len(regexp_extract_all(body, '[A-Za-z]')) AS n_letters,
            len(regexp_extract_all(body, '[A-Z]')) AS n_capitals,
            len([w FOR w IN words IF regexp_matches(w, '[A-Za-z]|[^\x00-\x7F]')]) AS n_lettered,
            len(regexp_extract_all(body, '[\x00-\x08\x0E-\x1F\x7F]')) AS n_controls
        FROM texts),
    ledger AS (
        SELECT *, (n_words < 20)::BIGINT
            + 2 * (100 * n_repeat_words > 30 * n_words)::BIGINT
            + 4 * (100 * n_symbols > 20 * n_words)::BIGINT
            + 8 * (word_chars NOT BETWEEN 2 * n_words AND 20 * n_words)::BIGINT
            + 16 * (100 * n_dup_lines > 50 * n_lines)::BIGINT
            + 32 * (100 * n_capitals > 60 * n_letters)::BIGINT
            + 64 * (100 * n_lettered < 60 * n_words)::BIGINT
            + 128 * (100 * n_stutters > 30 * n_words)::BIGINT
            + 256 * (100 * n_controls > 2 * word_chars)::BIGINT AS failed_bits
        FROM measures)
    SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
        failed_bits % 4 > 0 AS base_failed, failed_bits = 0 AS kept, failed_bits,
        2 AS policy_version
    FROM ledger"""

DUPLICATE_GROUPS = r"""
    WITH RECURSIVE texts AS (
        SELECT doc_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    shingles AS (
        SELECT DISTINCT doc_id, list(word) OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
        FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts)
        QUALIFY len(shingle) = 5 OR place = 0),
    sets AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
    links AS MATERIALIZED (
        SELECT a.doc_id, b.doc_id AS other
        FROM sets a JOIN sets b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.size, b.size
        HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
    reached AS (
        SELECT doc_id AS start, doc_id FROM documents
        UNION SELECT start, other FROM reached JOIN links USING (doc_id))
    SELECT start AS doc_id, (SELECT count(*) FROM shingles WHERE doc_id = start) AS n_shingles,
        min(reached.doc_id) AS component_id, start = component_id AS kept
    FROM reached GROUP BY start"""
