"""Lexicon-based sentiment scoring with idioms, emoticons, emoji and extended negation rules.

The base scorer only tokenises words. This one also treats phrases (regardless of their internal
whitespace) and emoticons as tokens, which are looked up, boosted and negated like any word. An emoji
missing from the lexicon is replaced by the words of its description. Most rules are therefore just
extra rows in the word lists. Caller-supplied entries override the defaults defined here.
"""

import math
import unicodedata
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    expr,
    length,
    lit,
    lower,
    regexp_extract_all,
    replace,
    when,
)

from hustings.operators import sentiment
from hustings.operators.lookup import skew_safe_join
from hustings.operators.phrases import replace_phrases
from hustings.operators.sentiment import BOOST_BY_DISTANCE, NEGATION_FACTOR, WordLists

# Idioms whose valence differs from that of their individual words.
IDIOMS = {
    "bad ass": 1.5,
    "broken heart": -2.9,
    "bus stop": 0.0,
    "cut the mustard": 2.0,
    "hand to mouth": -2.0,
    "kiss of death": -1.5,
    "the bomb": 3.0,
    "to die for": 3.0,
    "yeah right": -2.0,
}
# Symbols in these blocks use their Unicode name, such as "fire", as the default description.
EMOJI_BLOCKS = (range(0x2600, 0x27C0), range(0x1F300, 0x1F3FB), range(0x1F400, 0x1FB00))
# Overrides, grouped by meaning, for emoji whose Unicode name only describes their appearance.
EMOJI = {
    ":)": "☺😀😁😂😃😄😊🙂🥳",
    ":(": "☹😔😞😟😢😭🙁💔",
    "love": "❤😍🥰",
    "good": "👍👏💯",
    "bad": "👎💩",
    "angry": "😠😡🤬",
}
# Phrases that weaken the following words, and the boost they apply.
DAMPENERS = ("just enough", "kind of", "sort of")
DAMPENER_BOOST = -0.293
# 'least' negates, as does any word ending in n't. These phrases contain a negator but do not negate.
NON_NEGATING_PHRASES = (
    "at least",
    "no doubt",
    "very least",
    "without a doubt",
    "without doubt",
)
# Phrases that contain a negator but intensify the following words, and their factor in percent.
EMPHATIC_PHRASES = ("never so", "never this")
EMPHATIC_FACTOR = 125

_WORD_CHARACTER = r"[\p{L}\p{N}']"
_EMOTICON_BODY = r">?[:;=]['-]?[()\[\]/\\|*dop]|[()]-?:|</?3|\^_*\^|-_+-"
_EMOTICON = rf"(?<!\S)(?:{_EMOTICON_BODY})(?!{_WORD_CHARACTER})"
# Requests colour rendering of an emoji without changing which emoji it is.
_VARIATION_SELECTOR = "\ufe0f"
_WORD_OR_EMOJI = rf"{_WORD_CHARACTER}|\p{{So}}"


def informal_scores(
    rows: DataFrame,
    keys: Sequence[str],
    word_lists: WordLists,
    idioms: DataFrame | None = None,
    emoji: DataFrame | None = None,
) -> DataFrame:
    """Score text like :func:`hustings.operators.sentiment.text_scores`, using the extended rules.

    ``idioms`` has columns ``phrase`` and ``valence``; ``emoji`` has ``emoji`` and ``description``.
    The first column in ``keys`` must uniquely identify a row.
    """
    spark = rows.sparkSession
    lexicon = _with_defaults(word_lists.lexicon, _build_idiom_table(spark, idioms))
    extended = WordLists(lexicon, _with_phrases(word_lists.modifiers))
    # Derived lists have no reliable size estimate, so use the similarly sized inputs as a proxy.
    size_proxy = word_lists.lexicon.select("word").union(
        word_lists.modifiers.select("word")
    )
    for extra, column in ((idioms, "phrase"), (emoji, "description")):
        size_proxy = (
            size_proxy if extra is None else size_proxy.union(extra.select(column))
        )

    tokenized = rows.withColumn("tokens", _tokenize(lower("text")))
    replaced = replace_phrases(
        tokenized,
        keys[:1],
        _build_replacements(extended, _build_emoji_table(spark, emoji)),
        size_proxy,
    )
    scorable = F.filter(
        "tokens", lambda token: (length(token) > 1) | token.rlike(_WORD_OR_EMOJI)
    )
    size_proxies = WordLists(size_proxy, word_lists.modifiers)
    tokens = sentiment.match_lexicon_tokens(
        replaced, keys, scorable, extended, size_proxies
    )
    value = (
        sentiment.boosted_valence()
        * _negation_multiplier()
        * sentiment.contrast_weight()
    )
    return sentiment.aggregate_scores(
        _clear_modifier_scores(tokens, word_lists), keys, value
    )


def _negation_multiplier() -> Column:
    def factor_at(distance: int) -> Column:
        word = col(f"word_{distance}")
        negates = col(f"negates_{distance}") | word.endswith("n't")
        return (
            when(word.isin(*EMPHATIC_PHRASES), EMPHATIC_FACTOR)
            .when(negates, NEGATION_FACTOR)
            .otherwise(100)
        )

    return math.prod(map(factor_at, BOOST_BY_DISTANCE))


def _clear_modifier_scores(tokens: DataFrame, word_lists: WordLists) -> DataFrame:
    """Null the scores of words used as modifiers, such as the first in 'no good' or 'awfully good'."""
    modifiers = word_lists.modifiers.selectExpr("word", "true AS can_modify")
    targets = word_lists.lexicon.selectExpr(
        "word AS next_word", "valence != 0 AS has_target"
    )
    keep_scores = expr("(can_modify AND has_target) IS NOT TRUE")
    tokens = skew_safe_join(
        skew_safe_join(tokens, modifiers, "word", "left"), targets, "next_word", "left"
    )
    score_columns = ("valence", "subjectivity")
    return tokens.withColumns(
        {name: when(keep_scores, col(name)) for name in score_columns}
    )


def _tokenize(text: Column) -> Column:
    """Split text into words, emoticons and other single characters (emoji or phrase separators)."""
    pattern = rf"{_WORD_CHARACTER}++|{_EMOTICON}|[^\s\p{{Z}}{_VARIATION_SELECTOR}]"
    return regexp_extract_all(replace(text, lit("’"), lit("'")), lit(pattern), 0)


def _build_replacements(word_lists: WordLists, emoji: DataFrame) -> DataFrame:
    """Map multi-token entries to a single token, and unlisted emoji to their description's tokens."""
    vocabulary = word_lists.lexicon.select("word").union(
        word_lists.modifiers.select("word")
    )
    entry_tokens = _tokenize(col("word")).alias("run")
    phrase_rules = vocabulary.select(
        entry_tokens, array("word").alias("replacement")
    ).filter("size(run) > 1")
    emoji_rules = emoji.join(vocabulary, "word", "left_anti").select(
        entry_tokens, _tokenize(lower("description"))
    )
    return phrase_rules.union(emoji_rules)


def _build_idiom_table(spark: SparkSession, overrides: DataFrame | None) -> DataFrame:
    defaults = _table(spark, list(IDIOMS.items()), "word", "valence")
    if overrides is None:
        return defaults
    by_phrase = overrides.dropna().groupBy(lower("phrase").alias("word"))
    return _with_defaults(by_phrase.agg(avg("valence").alias("valence")), defaults)


def _build_emoji_table(spark: SparkSession, overrides: DataFrame | None) -> DataFrame:
    symbols = (chr(code) for block in EMOJI_BLOCKS for code in block)
    names = {
        symbol: unicodedata.name(symbol)
        for symbol in symbols
        if unicodedata.name(symbol, "")
    }
    meanings = {symbol: meaning for meaning, group in EMOJI.items() for symbol in group}
    defaults = _table(spark, list((names | meanings).items()), "word", "description")
    if overrides is None:
        return defaults
    normalized = replace("emoji", lit(_VARIATION_SELECTOR)).alias("word")
    return _with_defaults(
        overrides.select(normalized, "description").dropna(), defaults
    )


def _with_phrases(modifiers: DataFrame) -> DataFrame:
    defaults = [
        *((phrase, DAMPENER_BOOST, False) for phrase in DAMPENERS),
        *((phrase, 0.0, False) for phrase in NON_NEGATING_PHRASES + EMPHATIC_PHRASES),
        ("least", 0.0, True),
    ]
    phrases = _table(modifiers.sparkSession, defaults, "word", "boost", "negates")
    return _with_defaults(modifiers, phrases)


def _with_defaults(entries: DataFrame, defaults: DataFrame) -> DataFrame:
    return entries.unionByName(
        defaults.join(entries, "word", "left_anti"), allowMissingColumns=True
    )


def _table(spark: SparkSession, rows: list[tuple], *columns: str) -> DataFrame:
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), names=list(columns))
    )
