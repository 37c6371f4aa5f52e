"""Fragments of DuckDB SQL that state what the jobs compute.

The jobs' results are checked against plain SQL over the same tables; these
fragments spell out the shared rules (UTF-16 lengths, cleaning, sentence
splitting, stop lists, eligibility) once, in DuckDB's dialect.
"""

from __future__ import annotations

from palimpsest.functions import text as tx


def quote(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def u16(x: str) -> str:
    """UTF-16 length of ``x``: code points plus one per character beyond U+FFFF."""
    return f"(length({x}) + length(regexp_replace({x}, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')))"


def clean(x: str) -> str:
    return f"regexp_replace(regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), '[ \\n]+', ' ', 'g')"


def pieces(x: str) -> str:
    """Cleaned sentences of ``x`` (cleaned text holds no LF, so LF can mark the cuts)."""
    marked = f"regexp_replace({clean(x)}, '([.!?]) ', '\\1' || chr(10), 'g')"
    return f"list_filter(string_split({marked}, chr(10)), lambda s: s <> '')"


def sentence_structs(page_number: str, x: str) -> str:
    return (
        f"list_transform({pieces(x)}, lambda s, k: {{'pageNumber': CAST({page_number} AS INTEGER), "
        f"'sentenceIndex': CAST(k - 1 AS INTEGER), 'sentenceLength': CAST({u16('s')} AS INTEGER), 'sentence': s}})"
    )


def year(x: str) -> str:
    return f"nullif(regexp_extract({x}, '20[0-9][0-9]', 0), '')"


def kind(x: str) -> str:
    return (
        f"CASE WHEN regexp_matches({x}, '(?i)diplo') THEN 'dip' WHEN regexp_matches({x}, '(?i)magistr') THEN 'mag' "
        f"WHEN regexp_matches({x}, '(?i)doktorsk') THEN 'dok' ELSE 'misc' END"
    )


def long_kind(x: str) -> str:
    return (
        f"CASE WHEN regexp_matches({x}, '(?i)diplo') THEN 'diplomsko-delo' "
        f"WHEN regexp_matches({x}, '(?i)magistr') THEN 'magistrsko-delo' "
        f"WHEN regexp_matches({x}, '(?i)doktorsk') THEN 'doktorska-disertacija' END"
    )


def has_stop_substring(x: str) -> str:
    return "(" + " OR ".join(f"contains({x}, {quote(w)})" for w in tx.STOP_WORDS + tx.STOP_SYMBOLS) + ")"


def tokens(x: str) -> str:
    return f"regexp_extract_all(lower({x}), '[\\p{{L}}\\p{{N}}]+')"


def has_stop_token(toks: str) -> str:
    return f"list_has_any({toks}, [{', '.join(quote(t) for t in tx.STOP_TERMS)}])"


def readable(content: str) -> str:
    return f"(octet_length({content}) > 0 AND try(decode({content})) IS NOT NULL)"


def base_name(path: str) -> str:
    return f"regexp_extract({path}, '[^/]*$', 0)"


def utf16_prefix(x: str, n: int = 5) -> str:
    cases = " ".join(f"WHEN {u16(f'left({x}, {k})')} <= {n} THEN left({x}, {k})" for k in range(n, 0, -1))
    return f"CASE {cases} ELSE '' END"


SENTENCE_ROWS = (
    "SELECT fileName, s.pageNumber AS pageNumber, s.sentenceIndex AS sentenceIndex, "
    "s.sentenceLength AS sentenceLength, s.sentence AS sentence "
    "FROM (SELECT fileName, unnest(sentences) AS s FROM thesis_documents) AS t WHERE s IS NOT NULL"
)

SEARCHABLE = f"""
searchable AS (
  SELECT fileName, pageNumber, sentenceIndex, sentence, {tokens('sentence')} AS tokens,
         NOT {has_stop_token(tokens('sentence'))} AS is_target
  FROM (SELECT DISTINCT fileName, pageNumber, sentenceIndex, sentence FROM ({SENTENCE_ROWS}) AS r
        WHERE sentence IS NOT NULL AND sentenceLength BETWEEN 100 AND 400
          AND NOT {has_stop_substring('sentence')}) AS e
),
probes AS (SELECT * FROM searchable WHERE len(tokens) > 0),
targets AS (SELECT * FROM searchable WHERE is_target),
links AS (
  SELECT a.fileName AS fileName_a, a.pageNumber AS pageNumber_a, a.sentenceIndex AS sentenceIndex_a,
         a.sentence AS sentence_a, b.fileName AS fileName_b, b.pageNumber AS pageNumber_b,
         b.sentenceIndex AS sentenceIndex_b, b.sentence AS sentence_b, a.tokens AS tokens_a, b.tokens AS tokens_b
  FROM probes AS a JOIN targets AS b ON a.fileName <> b.fileName
  WHERE contains(' ' || array_to_string(b.tokens, ' ') || ' ', ' ' || array_to_string(a.tokens, ' ') || ' ')
)"""

SCORED = f"""{SEARCHABLE},
stats AS (SELECT count(*) AS n, avg(len(tokens)) AS avg_len FROM targets),
token_df AS (SELECT t AS token, count(*) AS df FROM (SELECT unnest(list_distinct(tokens)) AS t FROM targets) GROUP BY t),
probe_idf AS (
  SELECT p.fileName, p.pageNumber, p.sentenceIndex, p.sentence,
         sum(ln(1 + (stats.n - coalesce(d.df, 0) + 0.5) / (coalesce(d.df, 0) + 0.5))) AS idf_sum
  FROM (SELECT fileName, pageNumber, sentenceIndex, sentence, unnest(tokens) AS token FROM probes) AS p
  CROSS JOIN stats LEFT JOIN token_df AS d ON p.token = d.token
  GROUP BY p.fileName, p.pageNumber, p.sentenceIndex, p.sentence
),
scored AS (
  SELECT l.fileName_a, l.pageNumber_a, l.sentenceIndex_a, l.sentence_a,
         l.fileName_b, l.pageNumber_b, l.sentenceIndex_b, l.sentence_b,
         round(i.idf_sum * f * 2.2 / (f + 1.2 * (0.25 + 0.75 * len(l.tokens_b) / stats.avg_len)), 6) AS score
  FROM (SELECT *, len(list_filter(range(0, len(tokens_b) - len(tokens_a) + 1),
                                   lambda k: tokens_b[k + 1:k + len(tokens_a)] = tokens_a)) AS f FROM links) AS l
  JOIN probe_idf AS i ON l.fileName_a = i.fileName AND l.pageNumber_a = i.pageNumber
       AND l.sentenceIndex_a = i.sentenceIndex AND l.sentence_a = i.sentence
  CROSS JOIN stats
),
top AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY fileName_a, pageNumber_a, sentenceIndex_a, sentence_a
                                 ORDER BY score DESC, fileName_b, pageNumber_b, sentenceIndex_b, sentence_b) AS rk
    FROM scored) WHERE rk <= 4
),
best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY fileName_a, pageNumber_a, sentenceIndex_a, sentence_a, fileName_b
                                 ORDER BY score DESC, pageNumber_b, sentenceIndex_b, sentence_b) AS rb
    FROM top) WHERE rb = 1
)"""

LINK_COLS = (
    "fileName_a, pageNumber_a, sentenceIndex_a, sentence_a, fileName_b, pageNumber_b, sentenceIndex_b, sentence_b"
)

CLEAN_POINTS = (
    "clean AS (SELECT DISTINCT * FROM match_points WHERE fileNameB <> '[none]' AND fileNameA <> fileNameB)"
)

FILE_PAGES = f"""
file_pages AS (
  SELECT path, modification_time, content, {readable('content')} AS readable,
         CASE WHEN {readable('content')} THEN string_split(decode(content), chr(12)) END AS pages
  FROM thesis_files
)"""

INGESTED = f"""{FILE_PAGES},
ingested AS (
  SELECT path, modification_time, {base_name('path')} AS fileName,
         coalesce(array_to_string(pages, chr(10) || chr(10)), '') AS document,
         coalesce(flatten(list_transform(pages, lambda p, i: {sentence_structs('i', 'p')})), []) AS sentences
  FROM file_pages
)"""
