"""Repair stored posts with incorrect fields, candidate names or primary keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_set,
    expr,
    get,
    instr,
    left,
    length,
    lit,
    lower,
    min_by,
    regexp_extract_all,
    substr,
    substring,
    trim,
    when,
)

from hustings.functions.dates import from_utc_ntz
from hustings.functions.keys import post_key
from hustings.operators.lookup import skew_safe_join
from hustings.operators.ranking import first_per_key

_KEY_PARTS = ("user_id", "posted_at", "candidate")
# Uses a lookahead because adjacent timestamps may share an underscore delimiter.
_KEY_TIMESTAMP_PATTERN = r"(?=(_\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d+)?_))"
_TIMESTAMP_LENGTH = len("yyyy-MM-dd HH:mm:ss")


def repair_posts(posts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return repaired posts with their original key in ``old_pk``. Keys may no longer be unique.

    A missing author, timestamp or candidate is parsed from the key if it contains a valid timestamp.
    Posts that then have all three get the catalog's spelling of the candidate and a regenerated key.
    Other posts are left unchanged.
    """
    restored = _with_parts_from_key(posts).withColumn("plain", _plain("candidate"))
    candidates = catalog.filter("candidate IS NOT NULL")
    spellings = candidates.groupBy(_plain("candidate").alias("plain")).agg(
        collect_set("candidate").alias("listed"),
        min_by("candidate", "query_ord").alias("usual"),
    )
    is_complete = expr(" AND ".join(f"{part} IS NOT NULL" for part in _KEY_PARTS))
    is_misspelt = is_complete & ~array_contains("listed", col("candidate"))
    return (
        skew_safe_join(restored, spellings, "plain", "left", like=catalog)
        .withColumn(
            "candidate", when(is_misspelt, col("usual")).otherwise(col("candidate"))
        )
        .withColumn("old_pk", col("pk"))
        .withColumn("pk", when(is_complete, post_key(*_KEY_PARTS)).otherwise(col("pk")))
        .select(*posts.columns, "old_pk")
    )


def resolve_key_collisions(repaired: DataFrame) -> DataFrame:
    """Select one ``old_pk`` per ``pk``, preferring an unchanged key, then the lowest ``old_pk``."""
    precedence = [col("pk") != col("old_pk"), "old_pk"]
    return first_per_key(repaired.select("pk", "old_pk"), ["pk"], precedence)


def _with_parts_from_key(posts: DataFrame) -> DataFrame:
    def extract_time(segment: Column) -> Column:
        return substring(segment, 2, _TIMESTAMP_LENGTH)

    def is_valid(segment: Column) -> Column:
        return extract_time(segment).try_cast("timestamp_ntz").cast(
            "string"
        ) == extract_time(segment)

    segment = col("stamp")
    first_valid = get(
        F.filter(regexp_extract_all("pk", lit(_KEY_TIMESTAMP_PATTERN)), is_valid), 0
    )
    position = instr("pk", segment)
    parts = {
        "user_id": left("pk", position - 1),
        "posted_at": from_utc_ntz(extract_time(segment).cast("timestamp_ntz")),
        "candidate": substr("pk", position + length(segment)),
    }
    filled = {name: coalesce(name, part) for name, part in parts.items()}
    return posts.withColumn("stamp", first_valid).withColumns(filled).drop("stamp")


def _plain(candidate: str) -> Column:
    return lower(trim(candidate))
