"""A persistent inverted index from words to posts, so ad hoc searches avoid scanning all text.

The index consists of two tables. ``entries`` has one row per post and distinct word, sorted by word
and time. ``posts`` holds the fields returned for a hit, sorted by id, and includes posts without
words.

Each incremental update writes to both tables under a unique ``increment`` id, entries first. An
entry is live only if its post's current row has the same id. Entries orphaned by an interrupted job
are therefore never visible, and a late-arriving snapshot with an earlier fetch time can replace a
post without a delete.

A withdrawn post is replaced by a tombstone row. Its null fetch time sorts before every snapshot,
which excludes the post permanently.
"""

import math
import secrets
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    explode,
    lit,
    percentile_approx,
    pmod,
    struct,
    timestamp_seconds,
    xxhash64,
)

from hustings import schemas
from hustings.functions.dates import DayRange
from hustings.functions.text import space_separated_words, word_set
from hustings.operators.catalog import get_valid_queries
from hustings.operators.lookup import bloom_prefilter, anti_join_keys
from hustings.operators.postings import (
    estimate_bucket_sizes,
    repartition_evenly,
    merge_posting_runs,
    build_posting_runs,
)
from hustings.operators.posts import (
    SNAPSHOT_KEY,
    get_earliest_snapshots_bounded,
    get_earliest_snapshots,
)
from hustings.operators.search import (
    LIVE_SEARCH_LIMIT,
    join_queries,
    get_newest_hits,
    searchable_text,
)
from hustings.operators.seeking import filter_by_key_ranges
from hustings.operators.sizing import estimate_bytes, sort_partition_count, writer_count
from hustings.scratch import Workspace, cached, materialize
from hustings.session import temporary_settings
from hustings.sinks.by_post_id import PostIdTable, repartition_by_id_range
from hustings.sinks.versioned import VersionedTable

# Approximate on-disk size of a rare word's entry and of a post.
_ENTRY_BYTES, _POST_BYTES = 8, 80
# Approximate size of the same rows in task memory.
_HELD_ENTRY_BYTES, _HELD_POST_BYTES = 80, 240
# Maximum number of entries that one task sorts, regardless of index size.
_TASK_ENTRIES = 3 << 20
_MAX_BUCKET_BITS = 12
_MAX_IN_LIST_WORDS = 2_000
_PAGE_ROWS = 1 << 12
_COMPRESSION_SETTINGS = {"spark.sql.parquet.compression.codec": "zstd"}
# Lookback window for the newest hits: initial posts per requested hit, and growth factor.
_FIRST_POSTS_PER_HIT, _WIDENING = 32, 16


class SearchIndex:
    """An index of each post's earliest snapshot. ``shelf_bytes`` is the minimum bucket size."""

    def __init__(self, spark: SparkSession, path: str, shelf_bytes: int = 64 << 20):
        self._spark = spark
        self._shelf_bytes = shelf_bytes
        self._entries = _EntriesTable(spark, f"{path}/entries", schemas.INDEX_ENTRIES)
        self._posts = PostIdTable(spark, f"{path}/posts", schemas.INDEXED_POSTS)

    def extend(self, submissions: DataFrame) -> int:
        """Index new posts and return their count.

        Snapshots may be duplicated or arrive out of order. Only new posts are tokenized, and only
        the batch's id ranges are read from the index. If most of the batch is already indexed, it
        is prefiltered so that little more than the new text is shuffled.
        """
        self._entries.create()
        self._posts.create()
        current = self._current(submissions).selectExpr(
            "post_id", "fetched_at AS indexed_as_of", "increment AS replaces"
        )
        with Workspace(self._spark, "indexing") as workspace:
            existing = workspace.save(current)
            if (
                indexed_count := existing.count()
            ) and 2 * indexed_count > submissions.count():
                pending_ids = workspace.save(
                    _select_posts_to_index(submissions.select(SNAPSHOT_KEY), existing)
                )
                submissions, existing = (
                    bloom_prefilter(df, pending_ids, "post_id")
                    for df in (submissions, existing)
                )
            pending_posts = _select_posts_to_index(submissions, existing).withColumns(
                {
                    "words": space_separated_words(searchable_text()),
                    "increment": lit(secrets.randbits(63)),
                }
            )
            with temporary_settings(pending_posts.sparkSession, _COMPRESSION_SETTINGS):
                new_posts = workspace.save(pending_posts.drop("selftext"))
            if post_count := new_posts.count():
                self._entries.append(self._shelved(new_posts, post_count))
                self._posts.append(
                    repartition_by_id_range(new_posts, post_count * _POST_BYTES)
                )
        return post_count

    def search(self, query_text: str, days: DayRange | None = None) -> DataFrame:
        """Return the same rows as :func:`hustings.operators.search.search` over all indexed posts.

        Reads the entries for the query terms, then the posts in the id ranges of the hits. Entries
        for common terms are Bloom-filtered to posts containing the rarest term before the shuffle.
        """
        query_df = self._spark.range(1, numPartitions=1).select(
            word_set(lit(query_text))
        )
        terms = query_df.first()[0]
        entries = self._entries_of(query_df.toDF("terms"), _in(days)).filter(
            col("word").isin(terms)
        )
        word_counts = dict(entries.groupBy("word").count().collect())
        if len(terms) > 1:
            rarest_term = min(terms, key=lambda term: word_counts.get(term, 0))
            entries = bloom_prefilter(
                entries, entries.filter(col("word") == rarest_term), "post_id"
            )
        entries = _repartition_by_post(
            entries, sum(word_counts.values()) * _HELD_ENTRY_BYTES
        )
        match_counts = entries.groupBy("post_id", "increment").count()
        hits = materialize(
            match_counts.filter(col("count") == len(terms)).drop("count"), "hits"
        )
        return self._with_posts(hits).select(
            "post_id", "author", _posted_at(), "score", "title"
        )

    def match(self, catalog: DataFrame, days: DayRange | None = None) -> DataFrame:
        """Return the rows of :func:`hustings.operators.search.match_posts` for all indexed posts.

        All queries are evaluated together, so a catalog change can be tested on the full history
        without reading any text. Entries for its words are scanned three times, however many
        queries share them, and are Bloom-filtered to posts containing a query's rarest word before
        the shuffle.
        """
        return self._match(catalog, _in(days))

    def newest(
        self,
        catalog: DataFrame,
        limit: int = LIVE_SEARCH_LIMIT,
        days: DayRange | None = None,
    ) -> DataFrame:
        """Return the rows of :func:`hustings.operators.search.get_newest_hits` over :meth:`match`.

        Searches progressively larger time windows, newest first, and drops a query once it has
        ``limit`` hits. A common name therefore reads roughly its recent entries, however long the
        history is, and only a query with fewer than ``limit`` hits reads all of its entries.
        Computing the windows takes one scan of the post timestamps.
        """
        if limit < 1:
            raise ValueError("at least one hit must be asked for")
        with Workspace(self._spark, "newest") as workspace:
            pending_queries, top_hits = catalog, None
            for window_filter in self._back_in_time(
                _in(days), limit * _FIRST_POSTS_PER_HIT
            ):
                hits = self._match(pending_queries, window_filter)
                hits = (
                    hits if top_hits is None else hits.union(top_hits.drop("hit_rank"))
                )
                top_hits = workspace.save(get_newest_hits(hits, limit))
                completed_queries = top_hits.filter(col("hit_rank") == limit)
                pending_queries = workspace.save(
                    catalog.join(completed_queries, "query_ord", "left_anti")
                )
                if get_valid_queries(pending_queries).isEmpty():
                    break
            return materialize(top_hits, "newest")

    def withdraw(self, posts: DataFrame) -> int:
        """Tombstone each ``post_id`` in a materialized DataFrame and return how many were indexed.

        The cost scales with ``posts`` rather than with the index, but their words and titles remain
        on disk until :meth:`compact`. Tombstones are permanent and also exclude posts that have not
        landed yet.
        """
        existing = self._current(posts).selectExpr(
            "post_id", "fetched_at", "increment AS replaces"
        )
        pending_tombstones = (
            posts.select("post_id")
            .dropna()
            .distinct()
            .join(existing, "post_id", "left")
            .filter("replaces IS NULL OR fetched_at IS NOT NULL")
            .select("post_id", "replaces", lit(secrets.randbits(63)).alias("increment"))
        )
        with Workspace(self._spark, "withdrawal") as workspace:
            tombstones = workspace.save(pending_tombstones)
            row_count, indexed_count = tombstones.agg(
                count("*"), count("replaces")
            ).first()
            if row_count:
                self._posts.append(
                    repartition_by_id_range(
                        tombstones.to(self._posts.schema), row_count * _POST_BYTES
                    )
                )
        return indexed_count

    def erase(self, posts: DataFrame) -> int:
        """:meth:`withdraw` posts, then compact the index if it still contains any withdrawn post.

        Entries orphaned by an interrupted update do not trigger compaction, but the next compaction
        removes them.
        """
        withdrawn_count = self.withdraw(posts)
        if (
            not self._posts.read()
            .filter("fetched_at IS NULL AND replaces IS NOT NULL")
            .isEmpty()
        ):
            self.compact()
        return withdrawn_count

    def read(self) -> DataFrame:
        """Return the ``word``, ``post_id`` and ``posted_at`` of every live entry."""
        return self._counting_entries().select("word", "post_id", _posted_at())

    def compact(self) -> None:
        """Merge incremental updates to cluster entries by word, and drop stale entries.

        Entries from a single write are already clustered and are not shuffled.
        """
        entries = self._counting_entries()
        version = self._entries.version()
        if version and version.batch > 0:
            one_word_posts = entries.withColumnRenamed("word", "words")
            entries = self._shelved(one_word_posts, self._entries.read().count())
        self._entries.replace(entries)
        posts = self._posts.read()
        # Range partitioning co-locates each post's rows, so deduplication needs no extra shuffle.
        current = get_earliest_snapshots(
            repartition_by_id_range(posts, estimate_bytes(posts))
        )
        self._posts.replace(current.withColumn("replaces", lit(None)))

    def obsolete_folders(self) -> list[str]:
        """List folders superseded by compaction, which can be deleted once they have no readers."""
        return self._entries.obsolete_folders() + self._posts.obsolete_folders()

    def remove_own_obsolete(self) -> None:
        """Delete the :meth:`obsolete_folders` that were written entirely by this instance."""
        self._entries.remove_own_obsolete()
        self._posts.remove_own_obsolete()

    def _match(self, catalog: DataFrame, time_filter: Column) -> DataFrame:
        queries = get_valid_queries(catalog)
        entries = self._entries_of(queries, time_filter)
        with cached(
            entries.groupBy("word").count(), merge_partitions=True
        ) as word_counts:
            size = (word_counts.agg(F.sum("count")).first()[0] or 0) * _HELD_ENTRY_BYTES
            rarest_entries = bloom_prefilter(
                entries, _select_rarest_words(queries, word_counts), "word"
            )
            prefiltered = _repartition_by_post(
                bloom_prefilter(entries, rarest_entries, "post_id"), size
            )
            posts = prefiltered.groupBy("post_id", "increment").agg(
                collect_set("word").alias("found")
            )
            hits = materialize(join_queries(posts, catalog), "hits")
        return self._with_posts(hits).select(
            "post_id",
            "query_ord",
            "candidate",
            "author",
            "created_utc",
            "score",
            "fetched_at",
        )

    def _back_in_time(
        self, time_filter: Column, initial_post_count: int
    ) -> list[Column]:
        """Return predicates that split a time range into windows, newest first.

        Windows are sized by post count, so none is wasted on an outage or a misdated post.
        """
        created_utc = col("created_utc")
        timestamps = self._posts.read().filter(time_filter).select(created_utc)
        initial_fraction = min(initial_post_count / max(timestamps.count(), 1), 1)
        steps = range(math.ceil(-math.log(initial_fraction, _WIDENING)))
        percentiles = [
            max(1 - initial_fraction * _WIDENING**step, 0.0) for step in steps
        ]
        cutoffs = (
            timestamps.select(percentile_approx(created_utc, percentiles)).first()[0]
            if percentiles
            else None
        )
        if not (bounds := sorted(set(cutoffs or []), reverse=True)):
            return [time_filter]
        inner_windows = (
            (created_utc >= start) & (created_utc < end)
            for end, start in pairwise(bounds)
        )
        return [
            time_filter & window
            for window in (
                created_utc >= bounds[0],
                *inner_windows,
                created_utc < bounds[-1],
            )
        ]

    def _entries_of(self, queries: DataFrame, time_filter: Column) -> DataFrame:
        """Return the entries for all query ``terms``, possibly with a few false positives.

        Word and bucket filters are pushed down to the scan, unless there are so many words that
        most buckets would be read anyway.
        """
        entries = self._entries.read().filter(time_filter)
        query_words = queries.select(explode("terms").alias("word"))
        word_buckets = array(
            *(_word_bucket(col("word"), bits) for bits in range(_MAX_BUCKET_BITS + 1))
        )
        word_rows = query_words.select("word", word_buckets.alias("shelves")).take(
            _MAX_IN_LIST_WORDS + 1
        )
        if len(word_rows) > _MAX_IN_LIST_WORDS:
            return bloom_prefilter(entries, query_words, "word")
        if not word_rows:
            return entries.limit(0)
        buckets = sorted({bucket for row in word_rows for bucket in row.shelves})
        pruned_entries = entries.filter(f"shelf IN ({', '.join(map(str, buckets))})")
        return pruned_entries.filter(
            col("word").isin(sorted({row.word for row in word_rows}))
        )

    def _current(self, post_ids: DataFrame) -> DataFrame:
        posts_in_range = filter_by_key_ranges(self._posts.read(), post_ids, "post_id")
        return get_earliest_snapshots(
            _repartition_by_post(posts_in_range, post_ids.count() * _HELD_POST_BYTES)
        )

    def _with_posts(self, hits: DataFrame) -> DataFrame:
        """Join materialized hits to the current row of each post, dropping stale hits.

        Increments are compared with a range predicate so that Catalyst does not add them to the
        join key. The join then reuses the posts' partitioning instead of shuffling them again.
        """
        posts = self._current(hits).withColumnRenamed("increment", "_now")
        current_increment = col("_now")
        return hits.join(posts, "post_id").filter(
            col("increment").between(current_increment, current_increment)
        )

    def _counting_entries(self) -> DataFrame:
        """Return live entries. Increments and replaced posts are few, so no shuffle is needed."""
        posts = self._posts.read()
        replacements_by_increment = dict(
            posts.groupBy("increment").agg(count("replaces")).collect()
        )
        entries = self._entries.read().filter(
            col("increment").isin(list(replacements_by_increment))
        )
        if not any(replacements_by_increment.values()):
            return entries
        replaced_keys = posts.selectExpr("post_id", "replaces AS increment").dropna()
        return anti_join_keys(entries, materialize(replaced_keys, "replaced"))

    def _shelved(self, posts: DataFrame, approx_row_count: int) -> DataFrame:
        """Build sorted, bucketed and evenly partitioned entries from the ``words`` column."""
        bucket_sizes = estimate_bucket_sizes(posts, approx_row_count)
        entry_count = int(bucket_sizes.sum())
        total_bytes = entry_count * _ENTRY_BYTES
        bits = min(
            max(total_bytes // self._shelf_bytes, 1).bit_length() - 1, _MAX_BUCKET_BITS
        )
        num_partitions = max(
            writer_count(self._spark, total_bytes),
            math.ceil(entry_count / _TASK_ENTRIES),
        )
        runs = repartition_evenly(
            build_posting_runs(posts), bucket_sizes, 1 << bits, num_partitions
        )
        return merge_posting_runs(
            runs.withColumn("shelf", _word_bucket(col("word"), bits))
        )


class _EntriesTable(VersionedTable):
    """A table of index entries that preserves input order on write."""

    # Delta-encode timestamps and ids, since the deltas within a word are small.
    _OPTIONS = {
        "parquet.page.row.count.limit": str(_PAGE_ROWS),
        "parquet.writer.version": "v2",
        "parquet.enable.dictionary#created_utc": "false",
        "parquet.enable.dictionary#post_id": "false",
    }
    # Spark sorts a task's rows by partition column unless concurrent writers are enabled.
    _SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "64"}

    def _write_files(self, df: DataFrame, path: str) -> None:
        with temporary_settings(df.sparkSession, self._SETTINGS):
            df.write.partitionBy("shelf").options(**self._OPTIONS).parquet(path)


def _select_posts_to_index(submissions: DataFrame, existing: DataFrame) -> DataFrame:
    """Return each post's earliest snapshot if it is new or predates the one in ``existing``."""
    earliest = get_earliest_snapshots_bounded(submissions).join(
        existing, "post_id", "left"
    )
    return earliest.filter("replaces IS NULL OR fetched_at < indexed_as_of")


def _repartition_by_post(df: DataFrame, size: int) -> DataFrame:
    """Repartition by ``post_id`` ahead of a sort, allowing for up to ``size`` bytes in memory."""
    return df.repartition(sort_partition_count(df.sparkSession, size), "post_id")


def _word_bucket(word: Column, bits: int) -> Column:
    """Hash a word into one of ``2**bits`` buckets, with ids starting at ``2**bits``.

    The bucket count grows with the size of a write. Because the id encodes that count, a search can
    list every bucket that may contain a word without knowing the size of any write.
    """
    return ((1 << bits) + pmod(xxhash64(word), lit(1 << bits))).cast("int")


def _select_rarest_words(queries: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Return the ``word`` with the lowest entry ``count`` among each query's ``terms``."""
    query_words = (
        queries.select("terms").distinct().withColumn("word", explode("terms"))
    )
    with_counts = query_words.join(word_counts, "word", "left").fillna(0, ["count"])
    rarest_word = F.min(struct("count", "word"))["word"].alias("word")
    return with_counts.groupBy("terms").agg(rarest_word).drop("terms")


def _in(days: DayRange | None) -> Column:
    return days.holds("created_utc") if days else lit(True)


def _posted_at() -> Column:
    return timestamp_seconds("created_utc").alias("posted_at")
