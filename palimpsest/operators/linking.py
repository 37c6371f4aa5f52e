"""Phrase search: link each sentence to the sentences of other documents that contain it.

A probe links to a target in another file when the probe's tokens (lower-cased
runs of Unicode letters and digits) occur in the target as a contiguous run.
Instead of an inverted-index engine the search is a chain of ordinary joins:

1. Work on distinct token strings, not on sentence occurrences: a passage
   copied into a third of all documents is compared once, not once per copy.
2. Every target text is posted under a sample of its token trigrams: of so many
   neighbouring ones that with the smallest hash. Where a probe runs inside a target,
   both sample the same trigrams of the run, so nothing is lost. Postings hold hashes,
   not texts: a text has many of them, and each would carry it whole.
3. Every probe text picks the *rarest* of its sampled trigrams by the number of
   target texts posted under it, which keeps the candidate set small. Probes of
   fewer than three tokens are looked up whole.
4. Candidates are verified exactly with a padded substring test, scored once
   per text pair, and only then expanded back to sentence occurrences.

No Python runs in these plans; all of it is Spark SQL.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from palimpsest.functions import text as tx
from palimpsest.operators import corpus

KEY = ["fileName", "pageNumber", "sentenceIndex", "sentence"]
KEY_A = [f"{c}_a" for c in KEY]
KEY_B = [f"{c}_b" for c in KEY]
LINK_COLUMNS = KEY_A + KEY_B

K1 = 1.2
B = 0.75

# Neighbouring 3-grams of which at least one is posted. Of six, two in seven are on average.
WINDOWS = (6, 4, 2)


def searchable_sentences(
    documents: DataFrame,
    lo: int = 100,
    hi: int = 400,
    words=tx.STOP_WORDS,
    symbols=tx.STOP_SYMBOLS,
    terms=tx.STOP_TERMS,
) -> DataFrame:
    """Distinct eligible sentences with their tokens and whether they may be found.

    Eligible: non-NULL text, stored length in ``[lo, hi]`` and no boilerplate
    substring. ``is_target`` is false for sentences holding a stop term as a
    whole token: those may search but cannot be found.
    """
    sentences = corpus.explode_sentences(documents).where(F.col("sentence").isNotNull())
    sentences = corpus.filter_length_between(sentences, lo, hi)
    sentences = corpus.filter_boilerplate(sentences, words, symbols)
    distinct = sentences.select(*KEY).distinct()
    with_tokens = distinct.withColumn("tokens", tx.tokens("sentence"))
    return with_tokens.withColumn("is_target", ~tx.has_stop_term(F.col("tokens"), terms))


def probes_of(searchable: DataFrame) -> DataFrame:
    """Sentences that search: eligible and holding at least one token."""
    return searchable.where(F.size("tokens") > 0).select(*KEY, "tokens")


def targets_of(searchable: DataFrame) -> DataFrame:
    """Sentences that can be found."""
    return searchable.where("is_target").select(*KEY, "tokens")


def _token_string(tokens: Column) -> Column:
    return F.array_join(tokens, " ")


def _id_of(tokens: Column) -> Column:
    """The id of the text that the tokens make."""
    return _text_id(_token_string(tokens))


def _grams(tokens: Column, n: Column | int) -> Column:
    n = F.lit(n) if isinstance(n, int) else n
    count = F.size(tokens) - n + 1
    return F.when(
        count > 0,
        F.transform(F.sequence(F.lit(1), count), lambda i: F.array_join(F.slice(tokens, i, n), " ")),
    ).otherwise(F.array().cast("array<string>"))


def token_grams(tokens: Column, n: int = 3) -> Column:
    """The ``n``-grams of a token array, each joined by single spaces."""
    return _grams(tokens, n)


def _text_id(text: Column) -> Column:
    """A 128-bit digest that stands for a text where rows need not carry it."""
    return F.unhex(F.md5(text.cast("binary")))


def _texts(sentences: DataFrame, suffix: str) -> DataFrame:
    """The distinct token strings of the sentences with their ids.

    Joins need texts and ids that are not NULL, other uses do not. With both
    filtered here, and rows taken from the texts by ``explode_outer``, every use
    reads the texts by the same plan, so that they are searched for and shuffled once.
    """
    text, text_id = f"text_{suffix}", f"id_{suffix}"
    texts = sentences.select(_token_string(F.col("tokens")).alias(text)).distinct()
    texts = texts.withColumn(text_id, _text_id(F.col(text)))
    return texts.where(F.col(text).isNotNull() & F.col(text_id).isNotNull())


def _split(text: Column) -> Column:
    """The tokens that a text was joined from; they hold no spaces."""
    return F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(text, " "))


def _with_tokens(texts: DataFrame, suffix: str) -> DataFrame:
    return texts.withColumn(f"tokens_{suffix}", _split(F.col(f"text_{suffix}")))


def _of_tokens(test: Callable[[Column, Column], Column]) -> Column:
    """``test`` of the tokens of ``text_a`` and ``text_b``, each text being split once and not for every step of the test."""
    both = F.array(F.struct(_split(F.col("text_a")).alias("a"), _split(F.col("text_b")).alias("b")))
    return F.transform(both, lambda tokens: test(tokens["a"], tokens["b"]))[0]


def _paired(candidates: DataFrame, probe_texts: DataFrame, target_texts: DataFrame) -> DataFrame:
    """Candidate pairs of ids with both texts."""
    return candidates.join(probe_texts, "id_a").join(target_texts, "id_b")


def _once(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with the value computed once and not for every step of a loop in it."""
    return F.transform(F.array(value), then)[0]


def _hashed_grams(tokens: Column, n: int) -> Column:
    """Hashes of the ``n``-grams of a token array. Grams that meet by chance only add candidates."""

    def hashes(held: Column) -> Column:
        count = F.size(held) - (n - 1)
        grams = F.transform(F.sequence(F.lit(1), count), lambda i: F.xxhash64(F.slice(held, i, n)))
        return F.when(count > 0, grams).otherwise(F.array().cast("array<bigint>"))

    return _once(tokens, hashes)


def _sampled_grams(tokens: Column, shortest: Column) -> Column:
    """Of so many neighbouring 3-grams the one with the smallest hash, and this for every place in the tokens.

    A run of tokens has the same sample wherever it stands. The window is the longest
    that fits into ``shortest`` tokens; what it samples, every shorter window samples too.
    """

    def sample(window: int) -> Column:
        def smallest(grams: Column) -> Column:
            starts = F.sequence(F.lit(1), F.size(grams) - (window - 1))
            minima = F.transform(starts, lambda i: F.array_min(F.slice(grams, i, window)))
            return F.when(F.size(grams) >= window, F.array_distinct(minima)).otherwise(F.array().cast("array<bigint>"))

        return _once(_hashed_grams(tokens, 3), smallest)

    return F.coalesce(*(F.when(shortest >= window + 2, sample(window)) for window in WINDOWS), _hashed_grams(tokens, 3))


def _postings(target_texts: DataFrame, shortest: Column) -> DataFrame:
    """Every target text under its sampled 3-grams, and under shorter grams if any run looked up has so few tokens."""
    tokens, none = F.col("tokens_b"), F.array().cast("array<bigint>")
    shorter = [F.when(shortest <= n, _hashed_grams(tokens, n)).otherwise(none) for n in (1, 2)]
    grams = F.array_distinct(F.flatten(F.array(*shorter, _sampled_grams(tokens, shortest))))
    return target_texts.select("id_b", F.explode_outer(grams).alias("gram"))


def _rarest(probe_grams: DataFrame, postings: DataFrame) -> DataFrame:
    """The rarest gram of every probe text; probes whose rarest gram no target holds drop out."""
    gram_df = postings.groupBy("gram").agg(F.count(F.lit(1)).alias("df"))
    counted = probe_grams.join(gram_df, "gram", "left").select(
        "id_a", F.struct(F.coalesce("df", F.lit(0)).alias("df"), F.col("gram")).alias("g")
    )
    rarest = counted.groupBy("id_a").agg(F.min("g").alias("g"))
    return rarest.where(F.col("g.df") > 0).select("id_a", F.col("g.gram").alias("gram"))


def _anchors(runs: DataFrame, postings: DataFrame) -> DataFrame:
    """The rarest sampled trigram of every run of tokens, or the whole of a shorter run."""
    tokens = F.col("tokens_a")
    grams = F.when(F.size(tokens) < 3, F.array(F.xxhash64(tokens))).otherwise(_sampled_grams(tokens, F.size(tokens)))
    return _rarest(runs.select("id_a", F.explode_outer(grams).alias("gram")), postings)


def contains_run(text_a: Column, text_b: Column) -> Column:
    """True when the token string ``text_a`` occurs in ``text_b`` on token boundaries."""
    return F.concat(F.lit(" "), text_b, F.lit(" ")).contains(F.concat(F.lit(" "), text_a, F.lit(" ")))


def text_links(probes: DataFrame, targets: DataFrame) -> DataFrame:
    """Pairs of distinct probe and target token strings where the probe runs inside the target."""
    probe_texts = _texts(probes, "a")
    target_texts = _texts(targets, "b")
    searching = _with_tokens(probe_texts, "a")
    shortest = probes.agg(F.min(F.size("tokens")).alias("tokens")).scalar()
    postings = _postings(_with_tokens(target_texts, "b"), shortest)
    candidates = _anchors(searching, postings).join(postings, "gram").select("id_a", "id_b")
    pairs = _paired(candidates, probe_texts, target_texts)
    return pairs.where(contains_run(F.col("text_a"), F.col("text_b")))


def _expand(pairs: DataFrame, probes: DataFrame, targets: DataFrame, extra: list[str]) -> DataFrame:
    """Turn text pairs back into sentence pairs from different files."""
    a = probes.select(_id_of(F.col("tokens")).alias("id_a"), *[F.col(c).alias(f"{c}_a") for c in KEY])
    b = targets.select(_id_of(F.col("tokens")).alias("id_b"), *[F.col(c).alias(f"{c}_b") for c in KEY])
    joined = pairs.select("id_a", "id_b", *extra).join(a, "id_a").join(b, "id_b")
    return joined.where(F.col("fileName_a") != F.col("fileName_b")).select(*LINK_COLUMNS, *extra)


def link_phrases(probes: DataFrame, targets: DataFrame) -> DataFrame:
    """Every (probe, target) pair from different files where the probe's tokens run inside the target."""
    return _expand(text_links(probes, targets), probes, targets, [])


def run_count(tokens_a: Column, tokens_b: Column) -> Column:
    """Number of positions where ``tokens_a`` starts as a contiguous run inside ``tokens_b``."""
    m = F.size(tokens_a)
    last = F.size(tokens_b) - m
    return F.when(
        (m > 0) & (last >= 0),
        F.aggregate(
            F.sequence(F.lit(0), last),
            F.lit(0),
            lambda acc, i: acc + F.when(F.slice(tokens_b, i + 1, m) == tokens_a, 1).otherwise(0),
        ),
    ).otherwise(0)


def target_statistics(targets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Corpus statistics for BM25 over all targets.

    Returns a one-row frame ``(n_targets, avg_len)`` and the token document
    frequencies ``(token, df)``.
    """
    stats = targets.agg(
        F.count(F.lit(1)).alias("n_targets"), F.avg(F.size("tokens")).alias("avg_len")
    )
    token_df = (
        targets.select(F.explode_outer(F.array_distinct("tokens")).alias("token"))
        .where(F.col("token").isNotNull())
        .groupBy("token")
        .agg(F.count(F.lit(1)).alias("df"))
    )
    return stats, token_df


def _idf(df: Column, n: Column) -> Column:
    return F.log(1.0 + (n - df + 0.5) / (df + 0.5))


def score_texts(pairs: DataFrame, probes: DataFrame, targets: DataFrame, k1: float = K1, b: float = B) -> DataFrame:
    """Text pairs with a BM25 score computed over all targets, rounded to 6 places.

    For a probe with tokens ``t_1..t_m`` and a target of ``len`` tokens in
    which the probe's run starts at ``f`` positions, the score is
    ``sum_i idf(t_i) * f * (k1 + 1) / (f + k1 * (1 - b + b * len / avg_len))``
    with ``idf(t) = ln(1 + (N - df(t) + 0.5) / (df(t) + 0.5))``. The fraction
    does not depend on ``i``, so the idf sum is computed once per probe text.
    A target that holds the probe only with slack counts as one occurrence.
    """
    stats, token_df = target_statistics(targets)
    # One-row corpus statistics, evaluated once as scalar subqueries.
    n_targets = stats.select("n_targets").scalar()
    avg_len = stats.select("avg_len").scalar()
    idf_sum = (
        _with_tokens(_texts(probes, "a"), "a")
        .select("id_a", F.explode_outer("tokens_a").alias("token"))
        .where(F.col("token").isNotNull())
        .join(token_df, "token", "left")
        .groupBy("id_a")
        .agg(F.sum(_idf(F.coalesce("df", F.lit(0)), n_targets)).alias("idf_sum"))
    )
    f = F.greatest(_of_tokens(run_count), F.lit(1))
    norm = F.lit(k1) * (1 - b + b * F.col("len") / avg_len)
    # Both are taken before the join, which then need not shuffle the texts.
    return (
        pairs.withColumns({"f": f, "len": F.size(_split(F.col("text_b")))})
        .join(idf_sum, "id_a")
        .withColumn("score", F.round(F.col("idf_sum") * F.col("f") * (k1 + 1) / (F.col("f") + norm), 6))
    )


def score_links(probes: DataFrame, targets: DataFrame, k1: float = K1, b: float = B) -> DataFrame:
    """Every phrase link with its BM25 score."""
    return _expand(score_texts(text_links(probes, targets), probes, targets, k1, b), probes, targets, ["score"])


def _target_order() -> list[Column]:
    return [F.col(c).asc() for c in KEY_B]


def top_hits(scored: DataFrame, k: int = 4) -> DataFrame:
    """The ``k`` best links of every probe; ties go to the smaller target key.

    A ``row_number`` filter over the probe key, which Spark plans as a
    group limit applied before the shuffle as well as after it.
    """
    w = Window.partitionBy(*KEY_A).orderBy(F.col("score").desc(), *_target_order())
    return scored.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k).drop("_rank")


def _enough_targets(hits: DataFrame, text: str, order: list[Column], k: int) -> DataFrame:
    """Of the targets under each ``text``, enough for the ``k`` best outside any one file.

    At most ``k`` are kept per file, then the first ``2 * k``: whichever file
    the probe is in takes away at most ``k`` of them.
    """
    order = [*order, *_target_order()]
    in_file = Window.partitionBy(text, "fileName_b").orderBy(*order)
    overall = Window.partitionBy(text).orderBy(*order)
    few = hits.withColumn("_rank", F.row_number().over(in_file)).where(F.col("_rank") <= k)
    return few.withColumn("_rank", F.row_number().over(overall)).where(F.col("_rank") <= 2 * k).drop("_rank")


def best_links(probes: DataFrame, targets: DataFrame, k: int = 4, slop: int = 0) -> DataFrame:
    """The ``k`` best-scored links of every probe, as ``top_hits`` over all scored links.

    A score belongs to a pair of texts, so targets are cut per text before
    the probes' copies are joined. A passage in ``n`` documents then makes
    rows in proportion to ``n``, where all of its links would be ``n`` squared.
    """
    pairs = text_links_near(probes, targets, slop) if slop > 0 else text_links(probes, targets)
    scored = score_texts(pairs, probes, targets).select("id_a", "id_b", "score")
    a = probes.select(_id_of(F.col("tokens")).alias("id_a"), *[F.col(c).alias(f"{c}_a") for c in KEY])
    b = targets.where(F.col("fileName").isNotNull()).select(
        _id_of(F.col("tokens")).alias("id_b"), *[F.col(c).alias(f"{c}_b") for c in KEY]
    )
    hits = scored.join(_enough_targets(b, "id_b", [], k), "id_b")
    hits = _enough_targets(hits, "id_a", [F.col("score").desc()], k)
    links = a.join(hits, "id_a").where(F.col("fileName_a") != F.col("fileName_b"))
    return top_hits(links.select(*LINK_COLUMNS, "score"), k)


def best_hit_per_file(top: DataFrame) -> DataFrame:
    """Of a probe's kept links, the best one per matched file (ties to the smaller target key)."""
    w = Window.partitionBy(*KEY_A, "fileName_b").orderBy(
        F.col("score").desc(), F.col("pageNumber_b"), F.col("sentenceIndex_b"), F.col("sentence_b")
    )
    return top.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def nest_hits(top: DataFrame) -> DataFrame:
    """One row per probe with its kept hits ordered by score, then target key."""
    hit = F.struct(
        (-F.col("score")).alias("neg_score"),
        *[F.col(f"{c}_b").alias(c) for c in KEY],
        F.col("score").alias("score"),
    )
    grouped = top.groupBy(*KEY_A).agg(F.array_sort(F.collect_list(hit)).alias("h"))
    hits = F.transform(
        "h", lambda x: F.struct(*[x[c].alias(c) for c in KEY], x["score"].alias("score"))
    )
    return grouped.select(*[F.col(f"{c}_a").alias(c) for c in KEY], hits.alias("hits"))


def flatten_hits(nested: DataFrame) -> DataFrame:
    """One row per (probe, hit) of nested hits, with the hit's score: the inverse of ``nest_hits``."""
    exploded = nested.select(*[F.col(c).alias(f"{c}_a") for c in KEY], F.explode("hits").alias("h"))
    return exploded.select(*KEY_A, *[F.col(f"h.{c}").alias(f"{c}_b") for c in KEY], F.col("h.score").alias("score"))


def utf16_prefix(text: Column, n: int = 5) -> Column:
    """The longest prefix of at most ``n`` UTF-16 code units that keeps characters whole."""
    options = [F.when(tx.utf16_length(F.substring(text, 1, k)) <= n, F.substring(text, 1, k)) for k in range(n, 0, -1)]
    return F.coalesce(*options, F.lit(""))


def match_points(links: DataFrame, snippet: int = 5) -> DataFrame:
    """Match points: both locations, a short snippet of each sentence and the score (0 if none)."""
    score = F.coalesce(F.col("score"), F.lit(0.0)) if "score" in links.columns else F.lit(0.0)
    return links.select(
        F.col("fileName_a").alias("fileNameA"),
        F.col("fileName_b").alias("fileNameB"),
        F.col("pageNumber_a").alias("pageNumberA"),
        F.col("pageNumber_b").alias("pageNumberB"),
        F.col("sentenceIndex_a").alias("sentenceIndexA"),
        F.col("sentenceIndex_b").alias("sentenceIndexB"),
        utf16_prefix(F.col("sentence_a"), snippet).alias("sentenceA"),
        utf16_prefix(F.col("sentence_b"), snippet).alias("sentenceB"),
        score.cast("double").alias("score"),
    )


def match_report(links: DataFrame) -> DataFrame:
    """A readable three-line report per link: files and score, then both sentences."""
    return links.select(
        F.format_string(
            "%s -> %s %.6f\nA = %s\nB = %s",
            F.col("fileName_a"),
            F.col("fileName_b"),
            F.col("score"),
            F.col("sentence_a"),
            F.col("sentence_b"),
        ).alias("report")
    )


def reuse_share(searchable: DataFrame, probes: DataFrame, targets: DataFrame) -> DataFrame:
    """Per document: eligible sentences, how many of them link to another document, and the share.

    No sentence pairs are built. Each target text carries the smallest and
    largest file name holding it; each probe text takes the smallest and
    largest over the targets it runs inside. A sentence of file ``F`` links
    elsewhere exactly when that range holds a name other than ``F``. A
    passage copied into many documents thus costs rows in proportion to its
    copies, not to their square.
    """
    pairs = text_links(probes, targets).select("id_a", "id_b")
    target_files = targets.select(_id_of(F.col("tokens")).alias("id_b"), "fileName").groupBy("id_b").agg(
        F.min("fileName").alias("lo"), F.max("fileName").alias("hi")
    )
    reach = pairs.join(target_files, "id_b").groupBy("id_a").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    sentences = searchable.select("fileName", _id_of(F.col("tokens")).alias("id_a"))
    marked = sentences.join(reach, "id_a", "left").select(
        "fileName", F.coalesce((F.col("lo") != F.col("fileName")) | (F.col("hi") != F.col("fileName")), F.lit(False)).alias("_linked")
    )
    per_file = marked.groupBy("fileName").agg(
        F.count(F.lit(1)).alias("eligible"), F.count(F.when(F.col("_linked"), 1)).alias("linked")
    )
    return per_file.select(
        "fileName", "eligible", "linked", (F.col("linked") / F.col("eligible")).alias("share")
    )


def links_by_year(probes: DataFrame, targets: DataFrame, years: DataFrame) -> DataFrame:
    """Phrase links counted by the years of the probe's and the target's file: ``(year_a, year_b, links)``.

    ``years`` holds one row per ``name`` with its ``year``. No link is built:
    sentences are counted per text and year, the counts multiplied for each
    pair of texts, and the pairs that lie within one file taken off again.
    Both kinds of counts stand in one table, so the search runs once.
    """
    pairs = text_links(probes, targets).select("id_a", "id_b")

    def counts(sentences: DataFrame, side: str) -> DataFrame:
        """Sentences per text and year, under an empty ``scope``, and per text and file, under the file's."""
        named = years.select(F.col("name").alias("fileName"), F.col("year").alias(f"year_{side}"))
        dated = sentences.select(_id_of(F.col("tokens")).alias(f"id_{side}"), "fileName").join(named, "fileName", "left")
        scopes = F.array(F.lit(""), F.concat(F.lit("/"), "fileName"))
        scoped = dated.select(f"id_{side}", f"year_{side}", F.explode(scopes).alias("scope"))
        return scoped.groupBy(f"id_{side}", f"year_{side}", "scope").agg(F.count(F.lit(1)).alias(f"n_{side}"))

    both = pairs.join(counts(probes, "a"), "id_a").join(counts(targets, "b"), ["id_b", "scope"])
    product = F.col("n_a") * F.col("n_b")
    links = F.sum(F.when(F.col("scope") == "", product).otherwise(-product)).alias("links")
    return both.groupBy("year_a", "year_b").agg(links).where("links > 0")


def likely_sources(probes: DataFrame, targets: DataFrame, years: DataFrame) -> DataFrame:
    """Per document, the older documents it is linked with and how many of its sentences are.

    A sentence counts once per source, whether it was found there or holds a
    sentence of the source. Documents of the same or an unknown year are no source.
    """
    pairs = text_links(probes, targets).select("id_a", "id_b")
    known = years.where(F.col("year").isNotNull())

    def located(sentences: DataFrame, text: str) -> DataFrame:
        dated = sentences.join(known.select(F.col("name").alias("fileName"), "year"), "fileName")
        place = ["fileName", "year", "pageNumber", "sentenceIndex", _text_id(F.col("sentence")).alias("sentence")]
        return dated.select(_id_of(F.col("tokens")).alias(text), *place)

    def sources(sentences: DataFrame, text: str) -> DataFrame:
        held = sentences.select(_id_of(F.col("tokens")).alias(text), F.col("fileName").alias("source")).distinct()
        return held.join(known.select(F.col("name").alias("source"), F.col("year").alias("source_year")), "source")

    # Years are compared where links are made, so that only links to older documents are shuffled.
    older = F.col("source_year") < F.col("year")
    found = pairs.join(located(probes, "id_a"), "id_a").join(sources(targets, "id_b"), "id_b").where(older)
    holding = pairs.join(located(targets, "id_b"), "id_b").join(sources(probes, "id_a"), "id_a").where(older)
    linked = found.drop("id_a", "id_b").unionByName(holding.drop("id_a", "id_b")).distinct()
    return linked.groupBy("fileName", "source", "year", "source_year").agg(F.count(F.lit(1)).alias("sentences"))


def document_sizes() -> list[Column]:
    """Aggregates over a documents table: its rows and their sentences."""
    held = F.size(F.filter(F.coalesce("sentences", F.array()), lambda s: s.isNotNull()))
    return [F.count(F.lit(1)).alias("documents"), F.coalesce(F.sum(held), F.lit(0)).cast("long").alias("sentences")]


def search_sizes() -> list[Column]:
    """Aggregates over searchable sentences: eligible probes and targets."""
    return [F.count(F.lit(1)).alias("eligible"), F.count(F.when(F.col("is_target"), 1)).alias("targets")]


def corpus_counts(documents: DataFrame, searchable: DataFrame) -> DataFrame:
    """Documents, sentences, eligible probes and searchable targets, as one row."""
    sentence_counts = searchable.agg(*search_sizes())
    return documents.agg(*document_sizes()).select(
        "documents",
        "sentences",
        sentence_counts.select("eligible").scalar().alias("eligible"),
        sentence_counts.select("targets").scalar().alias("targets"),
    )


def sentence_postings(searchable: DataFrame, n: int = 3) -> DataFrame:
    """Every eligible sentence under each of its distinct token ``n``-grams, with the gram's frequency.

    The frequency is a partially aggregated count joined back, so a gram held
    by a large share of all sentences never lands whole in one task.
    """
    postings = searchable.select(*KEY, F.explode(F.array_distinct(_grams(F.col("tokens"), n))).alias("gram"))
    df = postings.groupBy("gram").agg(F.count(F.lit(1)).alias("df"))
    return postings.join(df, "gram").select("gram", *KEY, "df")


def _within_slop(tokens_a: Column, tokens_b: Column, slop: int) -> Column:
    """True when the probe's tokens take distinct target positions within ``slop``.

    Positions ``p_i`` (1-based) must hold ``tokens_a[i]``, be pairwise
    distinct and satisfy ``max(p_i - i) - min(p_i - i) <= slop``. Each window
    of offsets ``[s, s + slop]`` is tried for the ``s`` that the first token's
    occurrences allow; inside a window every probe token takes the smallest
    free matching position, which is optimal because the windows of equal
    tokens are intervals ordered by both ends.
    """
    m = F.size(tokens_a)
    lb = F.size(tokens_b)
    first = F.element_at(tokens_a, 1)

    def fits(s: Column) -> Column:
        def step(acc: Column, i: Column) -> Column:
            want = F.element_at(tokens_a, i)
            free = F.filter(
                F.sequence(i + s, i + s + slop),
                lambda p: (p >= 1)
                & (p <= lb)
                & (F.try_element_at(tokens_b, p) == want)
                & ~F.array_contains(acc["used"], p),
            )
            found = F.size(free) > 0
            return F.struct(
                (acc["ok"] & found).alias("ok"),
                F.when(found, F.concat(acc["used"], F.slice(free, 1, 1))).otherwise(acc["used"]).alias("used"),
            )

        start = F.struct(F.lit(True).alias("ok"), F.array().cast("array<int>").alias("used"))
        return F.aggregate(F.sequence(F.lit(1), m), start, step)["ok"]

    starts = F.filter(F.sequence(F.lit(1), F.greatest(lb, F.lit(1))), lambda p: F.try_element_at(tokens_b, p) == first)
    return (m > 0) & (lb > 0) & F.exists(
        starts, lambda p: F.exists(F.sequence(F.lit(0), F.lit(slop)), lambda d: fits(p - 1 - d))
    )


def _token_pairs(tokens: Column, gap: int) -> Column:
    """Each token with the one ``gap`` places after it, or before it if ``gap`` is negative."""
    count = F.greatest(F.size(tokens) - abs(gap), F.lit(0))
    first, second = (F.slice(tokens, 1 + max(0, shift), count) for shift in (-gap, gap))
    return F.zip_with(first, second, lambda x, y: F.concat_ws(" ", x, y))


def _hashed(grams: Column) -> Column:
    return F.transform(grams, lambda gram: F.xxhash64(gram))


def _half_candidates(probe_texts: DataFrame, target_texts: DataFrame) -> DataFrame:
    """Ids of text pairs that share the rarest sampled trigram of either half of the probe.

    At slop 1 a target holds the probe with at most one token put in between: a
    second shift would need two tokens in one place. So one half of the probe at
    least is a run of the target.
    """
    tokens, half = F.col("tokens_a"), F.ceil(F.size("tokens_a") / 2).cast("int")
    halves = F.array(F.slice(tokens, 1, half), F.slice(tokens, half + 1, F.size(tokens)))
    parts = probe_texts.select("id_a", F.posexplode(halves).alias("half", "tokens_a")).where(F.size("tokens_a") > 0)
    # Each half is looked up by itself, so it goes by an id of its own until it has its trigram.
    runs = parts.select(F.struct("id_a", "half").alias("id_a"), "tokens_a")
    shortest = probe_texts.agg(F.min(F.floor(F.size("tokens_a") / 2)).cast("int").alias("tokens")).scalar()
    shortest = F.greatest(shortest, F.lit(1))
    postings = _postings(target_texts, shortest)
    anchors = _anchors(runs, postings).select("id_a.id_a", "gram")
    return anchors.join(postings, "gram").select("id_a", "id_b").distinct()


def near_candidates(probe_texts: DataFrame, target_texts: DataFrame, slop: int) -> DataFrame:
    """Ids of text pairs that share the probe's rarest pair of neighbouring tokens, at most ``slop`` places off.

    Where a target holds the probe with slack, the distance of two neighbouring
    probe tokens is 1 in the probe and ``1 - slop`` to ``1 + slop`` in the
    target. Only probes of one token are looked up by a single token. At slop 1
    longer runs stay whole, and these are looked up instead.
    """
    if slop == 1:
        return _half_candidates(probe_texts, target_texts)
    gaps = [gap for gap in range(1 - slop, 2 + slop) if gap != 0]
    held = F.flatten(F.array("tokens_b", *(_token_pairs(F.col("tokens_b"), gap) for gap in gaps)))
    postings = target_texts.select("id_b", F.explode(F.array_distinct(_hashed(held))).alias("gram"))
    sought = F.when(F.size("tokens_a") == 1, F.col("tokens_a")).otherwise(_token_pairs(F.col("tokens_a"), 1))
    anchors = _rarest(probe_texts.select("id_a", F.explode(F.array_distinct(_hashed(sought))).alias("gram")), postings)
    return anchors.join(postings, "gram").select("id_a", "id_b")


def text_links_near(probes: DataFrame, targets: DataFrame, slop: int = 1) -> DataFrame:
    """Text pairs where the probe's tokens occur in the target in order with slack ``slop``.

    The positional test decides on the candidates. At slop 0 it is exactly the
    contiguous-run test.
    """
    slop = max(slop, 0)
    probe_texts, target_texts = _texts(probes, "a"), _texts(targets, "b")
    candidates = near_candidates(_with_tokens(probe_texts, "a"), _with_tokens(target_texts, "b"), slop)
    pairs = _paired(candidates, probe_texts, target_texts)
    if slop == 0:
        return pairs.where(contains_run(F.col("text_a"), F.col("text_b")))
    return pairs.where(_of_tokens(lambda tokens_a, tokens_b: _within_slop(tokens_a, tokens_b, slop)))


def link_phrases_near(probes: DataFrame, targets: DataFrame, slop: int = 1) -> DataFrame:
    """Links from probes to targets of other files holding the probe's tokens with slack ``slop``."""
    return _expand(text_links_near(probes, targets, slop), probes, targets, [])
