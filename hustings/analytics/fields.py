"""Profile archive JSON fields beyond the declared schema and break down approval by them."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    inline,
    isnull,
    lit,
    map_entries,
    nvl,
    schema_of_variant,
    struct,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import StructType

from hustings import schemas
from hustings.functions.dates import DayRange
from hustings.functions.exact import rounded_share
from hustings.functions.opinion import is_opinion
from hustings.operators.approval import vote_aggregates
from hustings.operators.posts import build_archive_posts
from hustings.operators.sentiment import WordLists, text_scores
from hustings.scratch import Workspace, materialize
from hustings.session import temporary_settings
from hustings.sources.archive import (
    VARIANT_SETTINGS,
    ExtraField,
    parse_archive_items,
    parse_items_with_variant,
)

_POST_KEY = ["response_id", "item_no"]


def profile_json_fields(responses: DataFrame) -> DataFrame:
    """Profile every ``path`` and ``json_type``, at any depth, in the posts of valid responses.

    Paths use ``parent.field`` for object fields and ``parent[]`` for array elements. If an object
    has duplicate keys, the last value is used. Each row reports whether the field is ``declared``,
    its ``occurrences``, the number of ``posts`` containing it and its ``first_response_id``.

    Posts are flattened one nesting level at a time. Each level is written without its scalar
    values, and the next iteration reads only its objects and arrays.
    """
    spark = responses.sparkSession
    with temporary_settings(spark, VARIANT_SETTINGS), Workspace(
        spark, "fields"
    ) as workspace:
        nested = parse_items_with_variant(responses).selectExpr(
            *_POST_KEY, "string(NULL) AS path", "item AS value"
        )
        paths = []
        schema = _explode_json_children(nested).schema
        while not paths or not nested.isEmpty():
            paths.append(workspace / f"level-{len(paths)}")
            _explode_json_children(nested).write.parquet(paths[-1])
            children = spark.read.schema(schema).parquet(paths[-1])
            nested = children.filter(col("json_type").isin("object", "array"))
        return materialize(
            _aggregate_field_stats(spark.read.schema(schema).parquet(*paths)), "fields"
        )


def approval_by_fields(
    responses: DataFrame,
    word_lists: WordLists,
    days: DayRange,
    by: Mapping[str, ExtraField],
    summed: Mapping[str, ExtraField] | None = None,
) -> DataFrame:
    """Compute ``approval`` grouped by candidate and the archive-only fields in ``by``.

    Aggregates the opinion posts that backfilling ``days`` would load into an empty store, and
    totals their ``summed`` fields. Posts missing a field are grouped under null, so a candidate's
    groups add up to the overall total. Ties between snapshots of the same post are broken by the
    highest extra field values.
    """
    spark = responses.sparkSession
    extra_fields = {**by, **(summed or {})}
    with temporary_settings(spark, VARIANT_SETTINGS), Workspace(
        spark, "fields"
    ) as workspace:
        items = parse_archive_items(responses, extra_fields)
        posts = workspace.save(
            build_archive_posts(items, days, also_kept=list(extra_fields))
        )
        scored = text_scores(
            posts, ["pk", "candidate", "votes", *extra_fields], word_lists
        )
        agg_exprs = [
            *vote_aggregates(),
            *(F.sum(name).alias(name) for name in summed or {}),
        ]
        totals = scored.filter(is_opinion()).groupBy("candidate", *by).agg(*agg_exprs)
        approval = rounded_share("approving_votes", "total_votes")
        return materialize(totals.withColumn("approval", approval), "approval")


def _explode_json_children(nested: DataFrame) -> DataFrame:
    """Explode each ``value`` into one row per object field or array element."""

    def make_child(path: Column, value: Column) -> Column:
        return struct(path.alias("path"), value.alias("value"))

    def field_to_child(field: Column) -> Column:
        return make_child(concat_ws(".", "path", field["key"]), field["value"])

    def item_to_child(item: Column) -> Column:
        return make_child(concat("path", lit("[]")), item)

    as_object = col("value").try_cast("map<string, variant>")
    as_array = col("value").try_cast("array<variant>")
    children = coalesce(
        transform(map_entries(as_object), field_to_child),
        transform(as_array, item_to_child),
    )
    # Any scalar type not in this map is one of Spark's numeric types.
    type_map = expr("map('STRING', 'string', 'BOOLEAN', 'boolean', 'VOID', 'null')")
    json_type = (
        when(as_object.isNotNull(), "object")
        .when(as_array.isNotNull(), "array")
        .otherwise(
            nvl(try_element_at(type_map, schema_of_variant("value")), lit("number"))
        )
    )
    return (
        nested.select(*_POST_KEY, inline(children))
        .withColumn("json_type", json_type)
        .withColumn(
            "value", when(col("json_type").isin("object", "array"), col("value"))
        )
    )


def _aggregate_field_stats(fields: DataFrame) -> DataFrame:
    # Top-level fields occur at most once per post, so most rows aggregate before the shuffle.
    may_repeat = col("path").contains(".") | col("path").endswith("[]")
    post_key = when(may_repeat, concat_ws(" ", *_POST_KEY)).alias("holder")
    is_declared = col("path").isin(
        StructType.fromDDL(schemas.ARCHIVE_ITEM_SCHEMA).names
    )
    return (
        fields.groupBy("path", "json_type", post_key)
        .agg(count("*").alias("values"), F.min("response_id").alias("first"))
        .groupBy("path", "json_type", is_declared.alias("declared"))
        .agg(
            F.sum("values").alias("occurrences"),
            F.sum(when(isnull("holder"), col("values")).otherwise(1)).alias("posts"),
            F.min("first").alias("first_response_id"),
        )
    )
