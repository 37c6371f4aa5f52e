"""Column functions over text: cleaning, sentences, patterns, tokens, Dice.

Every function maps columns to a column and is built from Spark SQL
expressions, so it runs inside the JVM, takes part in whole-stage code
generation where Spark allows it, and is visible to the optimizer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Boilerplate markers of the phrase matcher: a sentence holding any of these as a
# case-sensitive substring is neither probed nor searched.
STOP_WORDS = (
    "kazalo", "KAZALO", "abstract", "ABSTRACT", "seznam", "SEZNAM", "plagiatorstvo",
    "Datum", "literatura", "simboli", "strinjam", "objavo", "univerza", "dovoljujem",
    "pravici", "zagovora",
)
# Dot leaders of tables of contents and dash rules.
STOP_SYMBOLS = ("....", "---")
# Whole tokens, in any case, that keep a sentence from being a search target.
STOP_TERMS = (
    "kazalo", "abstract", "seznam", "plagiatorstvo", "datum", "literatura", "simboli",
    "strinjam", "objavo", "univerza", "dovoljujem", "pravici", "zagovora",
)

# Degree-kind keyword rules, tried in this order; short and long labels.
KIND_RULES = (("diplo", "dip"), ("magistr", "mag"), ("doktorsk", "dok"))
KIND_DEFAULT = "misc"
LONG_KIND_RULES = (
    ("diplo", "diplomsko-delo"),
    ("magistr", "magistrsko-delo"),
    ("doktorsk", "doktorska-disertacija"),
)

# Abbreviations that end in a dot without ending a sentence.
ABBREVIATIONS = ("npr.", "dr.", "mag.", "št.")

YEAR_PATTERN = "20[0-9]{2}"
TOKEN_PATTERN = r"[\p{L}\p{N}]+"
WORD_PATTERN = r"[\p{L}_]{3,}"
FORM_FEED = "\f"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def base_name(path: Column | str) -> Column:
    """The last ``/``-separated segment of a path."""
    return F.substring_index(_col(path), "/", -1)


def clean_text(text: Column | str) -> Column:
    """Strip characters up to U+0020 at both ends, then collapse runs of spaces and LFs.

    Tabs, CRs, no-break spaces and other characters inside the text stay.
    NULL gives NULL. The result is idempotent under this function.
    """
    stripped = F.regexp_replace(_col(text), r"\A[\x00-\x20]+|[\x00-\x20]+\z", "")
    return F.regexp_replace(stripped, "[ \n]+", " ")


def split_sentences(text: Column | str, abbreviations: tuple[str, ...] | Column = ()) -> Column:
    """Clean the text and split it at every space that directly follows ``.``, ``!`` or ``?``.

    A space after one of ``abbreviations`` (whole words, in any case) does not
    split. They can also be a column with an array for each row, which then holds
    them as they are written there. Empty pieces are dropped; a NULL text gives NULL.
    """
    end = r"(?<=[.!?])"
    if isinstance(abbreviations, Column):
        names = F.array_join(F.transform(abbreviations, lambda a: F.concat(F.lit(r"\Q"), a, F.lit(r"\E"))), "|")
        own = F.concat(F.lit(end + r"(?<!(?<![\p{L}\p{N}])(?:"), names, F.lit(")) "))
        pieces = F.split(clean_text(text), F.when(F.size(abbreviations) > 0, own).otherwise(end + " "), -1)
        return F.filter(pieces, lambda s: s != "")
    if abbreviations:
        names = "|".join(r"\Q" + a + r"\E" for a in abbreviations)
        end += r"(?<!(?<![\p{L}\p{N}])(?iu:" + names + "))"
    pieces = F.split(clean_text(text), end + " ", -1)
    return F.filter(pieces, lambda s: s != "")


def utf16_length(text: Column | str) -> Column:
    """Length in UTF-16 code units (Spark's ``length`` counts code points)."""
    return (F.octet_length(F.encode(_col(text), "UTF-16BE")) / 2).cast("int")


def utf16_units(text: Column | str) -> Column:
    """The UTF-16 code units of a text, each as four hex digits."""
    return F.regexp_extract_all(F.hex(F.encode(_col(text), "UTF-16BE")), F.lit("(.{4})"), 1)


def page_sentences(page_number: Column | str, text: Column | str, abbreviations: tuple[str, ...] | Column = ()) -> Column:
    """The sentence structs of one page: page number, index from 0, UTF-16 length, text."""
    return F.transform(
        split_sentences(text, abbreviations),
        lambda s, i: F.struct(
            _col(page_number).alias("pageNumber"),
            i.alias("sentenceIndex"),
            utf16_length(s).alias("sentenceLength"),
            s.alias("sentence"),
        ),
    )


def match_position(text: Column | str, pattern: str) -> Column:
    """0-based UTF-16 offset of the leftmost match of ``pattern``, -1 if none, NULL for NULL."""
    return F.regexp_instr(_col(text), F.lit(pattern)) - 1


def first_match(text: Column | str, pattern: str) -> Column:
    """The whole leftmost match of ``pattern``; NULL if none or for NULL text."""
    t = _col(text)
    return F.when(t.rlike(pattern), F.regexp_extract(t, pattern, 0))


def year_of(text: Column | str) -> Column:
    """The leftmost ``20`` plus two ASCII digits anywhere in the text, else NULL."""
    return F.regexp_substr(_col(text), F.lit(YEAR_PATTERN))


def _contains_ignoring_ascii_case(text: Column, word: str) -> Column:
    # Java's (?i) folds ASCII letters only, which is what the rules ask for.
    return text.rlike(f"(?i){word}")


def document_kind(text: Column | str, rules=KIND_RULES, default: str | None = KIND_DEFAULT) -> Column:
    """Label of the first rule whose keyword occurs anywhere, ignoring ASCII case.

    Rules are tried in order, not by position in the text. A text matching no
    rule, or a NULL text, gets ``default``.
    """
    t = _col(text)
    expr = None
    for keyword, label in rules:
        cond = F.coalesce(_contains_ignoring_ascii_case(t, keyword), F.lit(False))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(F.lit(default)) if default is not None else expr


def long_kind(text: Column | str) -> Column:
    """Long degree label (``diplomsko-delo`` and so on) or NULL."""
    return document_kind(text, LONG_KIND_RULES, None)


def contains_any(text: Column | str, needles=STOP_WORDS + STOP_SYMBOLS) -> Column:
    """True if any needle occurs as a case-sensitive substring; NULL for NULL."""
    alternation = "|".join(r"\Q" + n + r"\E" for n in needles)
    return _col(text).rlike(alternation)


def no_stop_words(text: Column | str) -> Column:
    """False if the text holds a boilerplate marker anywhere, else true; NULL for NULL."""
    return ~contains_any(text)


def tokens(text: Column | str) -> Column:
    """Maximal runs of Unicode letters and digits of the lower-cased text."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(TOKEN_PATTERN), 0)


def has_stop_term(token_array: Column | str, terms=STOP_TERMS) -> Column:
    """True if any token equals a stop term."""
    return F.arrays_overlap(_col(token_array), F.array(*[F.lit(t) for t in terms]))


def bind(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Spark re-evaluates an expression each time a lambda refers to it; wrapping
    the value in a one-element array and transforming that array binds it to
    a lambda variable instead.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def tagged_units(text: Column | str) -> Column:
    """The text's UTF-16 units as a set: each unit tagged with its occurrence number.

    The k-th occurrence of unit ``u`` becomes ``u:k``; so the size of the
    intersection of two tagged sets is the multiset overlap of the texts.
    """
    return bind(
        F.array_sort(utf16_units(text)),
        lambda ordered: F.transform(
            ordered,
            lambda u, i: F.concat(u, F.lit(":"), (i + 1 - F.array_position(ordered, u)).cast("string")),
        ),
    )


def dice_from_tags(tags_a: Column, tags_b: Column, len_a: Column, len_b: Column) -> Column:
    """Dice coefficient from tagged units and UTF-16 lengths; 0 if either side is empty."""
    overlap = F.size(F.array_intersect(tags_a, tags_b))
    return F.when((len_a == 0) | (len_b == 0), F.lit(0.0)).otherwise(
        (2.0 * overlap) / (len_a + len_b)
    )


def dice_similarity(a: Column | str, b: Column | str) -> Column:
    """Sørensen–Dice coefficient over single UTF-16 units taken as multisets.

    Case-sensitive, spaces count, order is ignored; 0.0 if either side is empty.
    1.0 means most alike.
    """
    return dice_from_tags(tagged_units(a), tagged_units(b), utf16_length(a), utf16_length(b))
