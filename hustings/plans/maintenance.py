"""Jobs that rewrite the post store. Each writes a new snapshot, so a failed run loses no data."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, when

from hustings.functions.keys import is_known_author
from hustings.functions.opinion import is_approving, is_opinion
from hustings.operators.ranking import first_per_key
from hustings.operators.repair import resolve_key_collisions, repair_posts
from hustings.operators.sentiment import WordLists, with_scores
from hustings.operators.sizing import broadcast_if_small
from hustings.scratch import Workspace, materialize
from hustings.sinks.post_store import PostStore
from hustings.sinks.quarantine import DuplicateQuarantine


class CompactionResult(NamedTuple):
    """Compaction summary. ``obsolete`` lists superseded folders that have not been deleted."""

    rows_before: int
    rows_after: int
    files_before: int
    files_after: int
    obsolete: list[str]


def rescore_store(store: PostStore, word_lists: WordLists) -> DataFrame:
    """Rescore all stored posts and return their old and new scores and opinion sides."""
    before = store.read()
    after = store.read(store.rewrite(with_scores(before, "pk", word_lists)))
    score_cols = ["pk", "polarity", "subjectivity", _opinion_side().alias("side")]
    old_scores = before.select(*score_cols).toDF(
        "pk", "old_polarity", "old_subjectivity", "old_side"
    )
    return old_scores.join(after.select(*score_cols), "pk").select(
        "pk",
        "old_polarity",
        "old_subjectivity",
        "polarity",
        "subjectivity",
        "old_side",
        "side",
    )


def refresh_votes(store: PostStore, submissions: DataFrame) -> DataFrame:
    """Replace the votes from each post's first snapshot with its latest known score.

    The store has no post id, so posts are matched on author and timestamp, and those without an
    author are left unchanged. Returns a lazily evaluated report of each post's old and new votes
    and when the new value was fetched.
    """
    snapshots = submissions.drop("title", "selftext").filter(is_known_author("author"))
    latest = first_per_key(
        snapshots, ["author", "created_utc"], [desc("fetched_at"), "post_id"]
    )
    scores = latest.selectExpr(
        "author AS user_id",
        "timestamp_seconds(created_utc) AS posted_at",
        "score",
        "fetched_at AS seen_at",
        # Catalyst would fold a plain literal into a filter, removing the salt from the join key.
        "explode(array(0)) AS salt",
    )
    # Salt posts with no author or timestamp to avoid a hot join key. They cannot match anyway.
    can_match = is_known_author("user_id") & col("posted_at").isNotNull()
    salted = store.read().withColumn("salt", when(can_match, 0).otherwise(F.hash("pk")))
    join_keys = ["user_id", "posted_at", "salt"]
    joined = salted.join(broadcast_if_small(scores, like=snapshots), join_keys, "left")
    after = store.read(
        store.rewrite(joined.withColumn("votes", coalesce("score", "votes")))
    )
    return (
        joined.select("pk", col("votes").alias("old_votes"), "seen_at")
        .join(after, "pk")
        .select("pk", "old_votes", "votes", "seen_at")
    )


def repair_store(
    store: PostStore, catalog: DataFrame, quarantine: DuplicateQuarantine
) -> DataFrame:
    """Repair fields, candidates and keys, and return the repaired posts with their ``old_pk``.

    Posts are deduplicated on the repaired key. Duplicates are written to ``quarantine`` in their
    original form before the store is rewritten. Only keys are shuffled to identify them.
    """
    posts = store.read()
    repaired = repair_posts(posts, catalog)
    with Workspace(store.spark, "repair") as workspace:
        keys = workspace.save(repaired.select("pk", "old_pk"))
        retained_keys = workspace.save(resolve_key_collisions(keys))
        duplicate_keys = broadcast_if_small(
            workspace.save(keys.join(retained_keys, "old_pk", "left_anti"))
        )
        quarantine.add(
            posts.join(duplicate_keys.selectExpr("old_pk AS pk", "pk AS kept_pk"), "pk")
        )
        after = store.read(
            store.rewrite(repaired.join(duplicate_keys, "old_pk", "left_anti"))
        )
        changed_keys = materialize(retained_keys.filter("pk != old_pk"), "moved-keys")
    with_old_key = after.join(broadcast_if_small(changed_keys), "pk", "left")
    return with_old_key.withColumn("old_pk", coalesce("old_pk", "pk"))


def compact_store(store: PostStore, file_bytes: int) -> CompactionResult:
    """Compact the store into files of about ``file_bytes`` without changing its data.

    Once the new files are complete, superseded files written by this run are deleted.
    """
    before = store.read()
    rows_before = before.count()
    files_before = len(before.inputFiles())
    store.compact(file_bytes)
    after = store.read()
    rows_after = after.count()
    files_after = len(after.inputFiles())
    store.remove_own_obsolete()
    return CompactionResult(
        rows_before, rows_after, files_before, files_after, store.obsolete_folders()
    )


def _opinion_side() -> Column:
    side = when(is_approving(), "approves").otherwise("disapproves")
    return when(is_opinion(), side).otherwise("ignored")
