"""Phrase replacement in token arrays, for phrase tables of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, collect_list, expr, posexplode_outer, size

from hustings.operators.lookup import skew_safe_join

_LEFTMOST_LONGEST_SQL = """
    aggregate(sort_array(found), slice(found, 1, 0), (chosen, next) ->
        if(next.start < try_element_at(chosen, -1).stop, chosen, concat(chosen, array(next))))"""
# Inside a lambda, each slice would copy all tokens, so tokens between phrases are read by index.
_REWRITE_TOKENS_SQL = """
    concat(
        flatten(transform(chosen, (phrase, i) -> concat(
            array_compact(transform(sequence(coalesce(get(chosen, i - 1).stop, 0), phrase.start),
                                    place -> if(place < phrase.start, tokens[place], NULL))),
            phrase.replacement))),
        slice(tokens, element_at(chosen, -1).stop + 1, size(tokens)))"""


def replace_phrases(
    df: DataFrame,
    keys: Sequence[str],
    phrases: DataFrame,
    like: DataFrame | None = None,
) -> DataFrame:
    """Replace each occurrence of a phrase's ``run`` in the ``tokens`` array with its ``replacement``.

    Overlaps resolve to the leftmost, then longest, match. Each token is joined to the lengths of the
    phrases that start with it, and the n-gram of each such length is joined to the matching phrase,
    so the work does not grow with the number of phrases. ``keys`` must be non-null and uniquely
    identify a row. ``like`` is a size proxy for ``phrases``, for use when its size is unknown.
    """
    like = phrases if like is None else like
    max_length = phrases.agg(F.max(size("run"))).first()[0] or 1
    lengths = phrases.selectExpr(
        "get(run, 0) AS head", "size(run) AS length"
    ).distinct()
    replacements = phrases.groupBy(array_join("run", " ").alias("spelling")).agg(
        F.min("replacement").alias("replacement")
    )

    exploded = df.select(
        *keys, "tokens", posexplode_outer("tokens").alias("start", "head")
    )
    lookaheads = exploded.selectExpr(
        *keys, "start", "head", f"slice(tokens, start + 1, {max_length}) AS ahead"
    )
    ngrams = (
        skew_safe_join(lookaheads, lengths, "head", "inner", like)
        .filter("length <= size(ahead)")
        .withColumn("spelling", array_join(F.slice("ahead", 1, "length"), " "))
        .drop("head", "ahead")
    )
    phrase_match = expr(
        "struct(start, -length AS precedence, start + length AS stop, replacement)"
    )
    matches = (
        skew_safe_join(ngrams, replacements, "spelling", "inner", like)
        .groupBy(*keys)
        .agg(collect_list(phrase_match).alias("found"))
        .selectExpr(*keys, f"{_LEFTMOST_LONGEST_SQL} AS chosen")
    )
    rewritten = expr(f"if(chosen IS NULL, tokens, {_REWRITE_TOKENS_SQL})")
    return (
        df.join(matches, list(keys), "left")
        .withColumn("tokens", rewritten)
        .drop("chosen")
    )
