"""Exact deduplication with a disk-backed keyed state.

Documents arrive through a stream whose state holds one small record per
distinct text, for ever: the digest of the normalised text, the identifier of
the document that stays, and where that document's content lies.  The state
lives in RocksDB on the executors' disks and in the shared checkpoint folder,
so its size is not bound by memory.  With a history folder it outlives the run,
and later deliveries are held against all earlier ones.  A digest that occurs twice is only a hit; the full bytes of the
copies are then compared with the content the record points to.

Everything runs as DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.llm.scratch import Scratch

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def normalised(text: Column) -> Column:
    """The text with each run of white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def track_groups(spark: SparkSession, content: str, schema: T.StructType, state: str, groups: str) -> None:
    """Bring the keyed state up to date with new files under ``content``.

    Reads the files that the checkpoint in ``state`` has not seen, and writes
    the records that changed to ``groups``, in one folder per batch.  A batch
    that is replayed after a failure overwrites its own folder.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    # Many small states: space set aside for each would outweigh their content.
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    arrivals = session.readStream.schema(schema).parquet(content)
    records = arrivals.groupBy("digest").agg(
        F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row")).alias("first"),
        F.count(F.lit(1)).alias("size"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{groups}/batch={batch_id}")

    query = (
        records.writeStream.outputMode("update")
        .trigger(availableNow=True)
        .option("checkpointLocation", state)
        .foreachBatch(write)
        .start()
    )
    query.awaitTermination()


def exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    digest: Callable[[Column], Column] = sha256,
    history: str | None = None,
    delivery: str = "only",
) -> DataFrame:
    """Every row of ``docs`` with the group of equal texts that it belongs to.

    Returns ``doc`` (all columns of the row), ``digest``, ``keep_id`` (the id of
    the row that stays), ``group_size`` and ``kept``.  The row with the
    smallest id stays; rows without an id come last, and of rows with the same
    id one stays.  Null and empty texts are equal.  An empty table gives an
    empty result.

    ``history`` is a folder in shared storage that keeps the state and the
    content of all deliveries.  The rows of ``docs``, the new ``delivery``, are
    then judged together with all earlier ones: an earlier document may be the
    one that stays, and counts in ``group_size``.  A delivery that was stopped
    can be given again under its name; one that was finished is not counted twice.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "exact-dedup")
    lasting = Scratch(spark, "exact-dedup", history) if history else scratch
    text = normalised(F.col("doc")[text_column])
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    content = rows.select(
        "doc",
        F.col("doc")[id_column].alias("id"),
        digest(text).alias("digest"),
        # Counts up within each written file, so it tells where the content lies.
        F.struct(F.lit(delivery).alias("delivery"), F.monotonically_increasing_id().alias("place")).alias("row"),
    )
    here = f"content/delivery={delivery}"
    content = lasting.read(here, content.schema) if lasting.complete(here) else lasting.store(here, content, "overwrite")
    kinds = {f.name: f for f in content.schema}
    track_groups(
        spark,
        lasting.path("content"),
        T.StructType([kinds["id"], kinds["digest"], kinds["row"]]),
        lasting.path("state"),
        lasting.path(f"groups/delivery={delivery}"),
    )
    record = T.StructType(
        [
            T.StructField("digest", T.BinaryType()),
            T.StructField(
                "first",
                T.StructType([T.StructField("no_id", T.BooleanType()), kinds["id"], kinds["row"]]),
            ),
            T.StructField("size", T.LongType()),
            T.StructField("batch", T.LongType()),
        ]
    )
    # The state gives the record of every digest of the delivery, with all earlier documents in it.
    lasting.make(f"groups/delivery={delivery}")
    groups = scratch.store(
        "latest",
        lasting.read(f"groups/delivery={delivery}", record)
        .groupBy("digest")
        .agg(F.max_by(F.struct("first", "size"), "batch").alias("last"))
        .select("digest", "last.first", "last.size"),
    )

    hits = groups.where("size > 1").select("digest", F.col("first.row").alias("keep_row"))
    everything = content
    if history:
        read = T.StructType([T.StructField(text_column, docs.schema[text_column].dataType)])
        everything = lasting.read("content", T.StructType([T.StructField("doc", read), *[kinds[c] for c in ("id", "digest", "row")]]))
    copies = scratch.store("hits", everything.select("digest", "id", "row", text.alias("text")).join(hits, "digest"))
    keepers = copies.where("row = keep_row").select("digest", F.col("text").alias("kept_text"))
    differing = copies.join(keepers, "digest").where("text != kept_text").select("digest").distinct()
    result = content.join(groups, "digest")
    if differing.isEmpty():
        scratch.drop("hits", *([] if history else ["state", "groups"]))
        return _described(result)
    # Different texts under one digest: group those by their full text.
    mixed = copies.join(differing, "digest", "left_semi")
    by_text = mixed.groupBy("digest", "text").agg(
        F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row")).alias("first"),
        F.count(F.lit(1)).alias("size"),
    )
    apart = mixed.select("digest", "text", "row").join(by_text, ["digest", "text"]).select("row", "first", "size")
    return _described(result.join(differing, "digest", "left_anti")).unionByName(
        _described(content.join(apart, "row"))
    )


def _described(rows: DataFrame) -> DataFrame:
    return rows.select(
        "doc",
        "digest",
        F.col("first.id").alias("keep_id"),
        F.col("size").alias("group_size"),
        (F.col("row") == F.col("first.row")).alias("kept"),
    )
