"""Lexicon-based polarity and subjectivity scoring.

Polarity follows Hutto and Gilbert, "A Parsimonious Rule-based Model for Sentiment Analysis of
Social Media Text" (ICWSM 2014), and subjectivity follows De Smedt and Daelemans, "Pattern for
Python" (JMLR 2012). Texts are exploded into tokens, joined to the word lists and summed per text in
a single codegen stage; only one aggregated row per text is shuffled.

The sums use integer arithmetic. Posts whose valences cancel out, or whose subjectivity is exactly
0.5, fall on the thresholds that decide whether they count as opinions, and floating-point error
could push them to either side.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_set,
    count,
    exists,
    explode,
    expr,
    least,
    lit,
    posexplode,
    posexplode_outer,
    signum,
    sqrt,
    try_divide,
    when,
)

from hustings.functions.exact import POLARITY_SCALE, to_polarity_units
from hustings.functions.text import count_char, array_contains_all, sentences, words
from hustings.operators.catalog import get_valid_queries
from hustings.operators.lookup import skew_safe_join
from hustings.operators.sizing import broadcast_if_small, ensure_parallelism

# The published constants of the polarity rules. Factors are in percent, valences in thousandths.
BOOST_BY_DISTANCE = {1: 100, 2: 95, 3: 90}
NEGATION_FACTOR = -74
CONTRAST_WORD = "but"
EMPHASIS_BY_COUNT = {"!": (0, 292, 584, 876, 1168), "?": (0, 0, 360, 540, 960)}
NORMALISATION = 15

# Fixed-point scale of a token's valence: 1000 for the base value, 100 for the boosts, 100 for each
# of three possible negations, and 2 for the contrast weight.
VALENCE_SCALE = 1000 * 100 * 100**3 * 2
_SUBJECTIVITY_SCALE = 1000 * 1000


@dataclass(frozen=True)
class WordLists:
    """The sentiment lexicon and the modifiers that boost or negate subsequent words."""

    lexicon: DataFrame
    modifiers: DataFrame


def text_scores(
    rows: DataFrame, keys: Sequence[str], word_lists: WordLists
) -> DataFrame:
    """Return ``keys``, ``polarity``, ``subjectivity`` and ``scored_words`` for each row's ``text``.

    ``keys`` must uniquely identify a row and may include narrow pass-through columns. Null text
    and text with no lexicon matches score 0.
    """
    tokens = match_lexicon_tokens(rows, keys, words("text"), word_lists)
    return aggregate_scores(
        tokens, keys, boosted_valence() * negation_multiplier() * contrast_weight()
    )


def with_scores(rows: DataFrame, key: str, word_lists: WordLists) -> DataFrame:
    """Add or replace the ``polarity`` and ``subjectivity`` columns. ``key`` must be unique."""
    scores = text_scores(rows, [key], word_lists).drop("scored_words")
    return rows.drop("polarity", "subjectivity").join(scores, key)


def sentence_polarity(
    posts: DataFrame, catalog: DataFrame, word_lists: WordLists
) -> DataFrame:
    """Return each post's mean polarity over the sentences that mention its candidate."""
    per_candidate = get_valid_queries(catalog).groupBy("candidate")
    queries = per_candidate.agg(collect_set("terms").alias("queries"))
    exploded_sentences = posexplode(sentences("text")).alias("number", "text")
    matching_sentences = (
        ensure_parallelism(posts, "pk")
        .join(broadcast_if_small(queries, like=catalog), "candidate")
        .select("pk", "candidate", "queries", exploded_sentences)
        # Exploding a single-element array stops Catalyst from re-tokenising for each query.
        .withColumn("found", explode(array(words("text"))))
        .filter(exists("queries", lambda terms: array_contains_all("found", terms)))
    )
    mean_polarity = F.sum(to_polarity_units()) / (count("*") * POLARITY_SCALE)
    return (
        text_scores(matching_sentences, ["pk", "candidate", "number"], word_lists)
        .groupBy("pk", "candidate")
        .agg(count("*").alias("sentences"), mean_polarity.alias("polarity"))
    )


def match_lexicon_tokens(
    rows: DataFrame,
    keys: Sequence[str],
    tokens: Column,
    word_lists: WordLists,
    size_reference: WordLists | None = None,
) -> DataFrame:
    """Return one row per token found in the lexicon, with the context the scoring rules need.

    Each row has the token's ``position``, ``valence`` and ``subjectivity``; ``word_N``,
    ``boost_N``, ``intensity_N`` and ``negates_N`` of the token N positions earlier; the
    ``next_word``; and the text's ``contrast_at`` and ``emphasis``. The first token is always
    retained, so every text appears in the output.

    For derived word lists, pass the source lists as ``size_reference`` for size estimation.
    """
    size_reference = size_reference or word_lists
    neighbour_exprs = [
        f"get(tokens, position - {n}) AS word_{n}" for n in BOOST_BY_DISTANCE
    ]
    neighbour_exprs.append("get(tokens, position + 1) AS next_word")
    lexicon = word_lists.lexicon.select(
        "word", *_to_thousandths("valence", "subjectivity")
    )
    modifiers = word_lists.modifiers.select(
        "word", *_to_thousandths("boost", "intensity"), "negates"
    )
    exploded_tokens = (
        rows.select(
            *keys, tokens.alias("tokens"), _punctuation_emphasis().alias("emphasis")
        )
        .withColumn("contrast_at", array_position("tokens", CONTRAST_WORD) - 1)
        .select("*", posexplode_outer("tokens").alias("position", "word"))
        .selectExpr(
            *keys, "emphasis", "contrast_at", "position", "word", *neighbour_exprs
        )
    )
    matched = skew_safe_join(
        exploded_tokens, lexicon, "word", "left", like=size_reference.lexicon
    ).filter(
        "valence IS NOT NULL OR subjectivity IS NOT NULL OR coalesce(position, 0) = 0"
    )
    for n in BOOST_BY_DISTANCE:
        suffixed_modifiers = modifiers.toDF(
            *(f"{name}_{n}" for name in modifiers.columns)
        )
        matched = skew_safe_join(
            matched,
            suffixed_modifiers,
            f"word_{n}",
            "left",
            like=size_reference.modifiers,
        )
    return matched


def boosted_valence() -> Column:
    """Return a token's valence, shifted away from zero by preceding booster words."""
    boost = " + ".join(
        f"coalesce(boost_{n}, 0) * {pct}" for n, pct in BOOST_BY_DISTANCE.items()
    )
    return expr(f"valence * 100 + CAST(sign(valence) AS BIGINT) * ({boost})")


def negation_multiplier() -> Column:
    """Return a multiplier that flips and dampens the valence once per preceding negation."""
    factors = (f"if(negates_{n}, {NEGATION_FACTOR}, 100)" for n in BOOST_BY_DISTANCE)
    return expr(" * ".join(factors))


def contrast_weight() -> Column:
    """Return a token's weight, scaled by 2: 0.5 before the first 'but' and 1.5 after it."""
    return expr("if(contrast_at < 0, 2, 2 + CAST(sign(position - contrast_at) AS INT))")


def aggregate_scores(
    tokens: DataFrame, keys: Sequence[str], token_valence: Column
) -> DataFrame:
    """Aggregate the output of :func:`match_lexicon_tokens` into scores per text.

    ``token_valence`` must be scaled by ``VALENCE_SCALE``.
    """
    intensified = col("subjectivity") * coalesce("intensity_1", lit(1000))
    capped = when(intensified > _SUBJECTIVITY_SCALE, _SUBJECTIVITY_SCALE).otherwise(
        intensified
    )
    sums = tokens.groupBy(*keys).agg(
        F.sum(token_valence).alias("valence"),
        F.max("emphasis").alias("emphasis"),
        F.sum(capped).alias("subjectivity"),
        count("subjectivity").alias("scored_words"),
    )
    signed_emphasis = (
        signum("valence").cast("long") * col("emphasis") * (VALENCE_SCALE // 1000)
    )
    raw_score = (col("valence") + signed_emphasis) / VALENCE_SCALE
    normalised = raw_score / sqrt(raw_score * raw_score + NORMALISATION)
    polarity = to_polarity_units(normalised) / POLARITY_SCALE
    subjectivity = try_divide("subjectivity", col("scored_words") * _SUBJECTIVITY_SCALE)
    return sums.select(
        *keys,
        coalesce(polarity, lit(0.0)).alias("polarity"),
        coalesce(subjectivity, lit(0.0)).alias("subjectivity"),
        "scored_words",
    )


def _punctuation_emphasis() -> Column:
    """Return the emphasis added by punctuation, capped at four occurrences of each mark."""
    return sum(
        expr(f"array{weights}")[least(count_char("text", mark), lit(len(weights) - 1))]
        for mark, weights in EMPHASIS_BY_COUNT.items()
    )


def _to_thousandths(*columns: str) -> list[Column]:
    return [expr(f"CAST(round({name} * 1000) AS BIGINT) AS {name}") for name in columns]
