"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.session import checkpoint_root, new_work_dir

#: Where ``written`` has put each table of this session.
_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def written(frame: DataFrame, name: str) -> DataFrame:
    """Write a result under the shared work folder and read it back: later steps start from the
    files, which outlive the executors that wrote them."""
    spark = frame.sparkSession
    checkpoint_root(spark)
    path = new_work_dir(spark, name)
    frame.write.parquet(path)
    back = spark.read.schema(frame.schema).parquet(path)
    _FOLDERS[back] = path
    return back


def discard(*frames: DataFrame) -> None:
    """Delete tables that ``written`` has made, once nothing reads them any more."""
    for frame in frames:
        path = frame.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(_FOLDERS.pop(frame))
        path.getFileSystem(frame.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def free_name(frame: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of the frame has it."""
    taken = {column.lower() for column in frame.columns}
    while name in taken:
        name += "_"
    return name


def spread(spark: SparkSession) -> int:
    """The session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file to any file system that Spark knows."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target, True)
    try:
        out.write(bytearray(content))
    finally:
        out.close()


def components(edges: DataFrame, name: str = "components") -> DataFrame:
    """Connected components of an undirected graph: node, component (its smallest node).

    ``edges`` has columns a and b; only nodes with an edge to another node are returned.
    Each round moves every node to the smallest label among its own, its neighbours' and its
    label's, which halves long chains; rounds go on until none changes.  Labels are written
    after each round, so a lost executor costs at most one.
    """
    edges = written(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                    .distinct(), name)
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    labels = latest = written(
        both.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("component")), name)
    while True:
        near = (both.join(labels.withColumnRenamed("node", "b"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        hooked = (labels.join(near, "node").select("node", "component", F.least("component", "near").alias("low")))
        # A node's old label also learns of the smaller one, so whole trees move at once.
        roots = hooked.groupBy(F.col("component").alias("root")).agg(F.min("low").alias("root_low"))
        moved = written(hooked.join(roots, F.col("component") == F.col("root"))
                        .select("node", F.col("component").alias("before"),
                                F.least("low", "root_low").alias("component")), name)
        discard(latest)
        latest, labels = moved, moved.select("node", "component")
        if moved.where("before <> component").isEmpty():
            discard(edges)
            return labels


def sized(frame: DataFrame, name: str, rows: int = 1_000_000) -> DataFrame:
    """Write a table of ids and mark it for broadcast if it has at most ``rows`` rows; a larger
    one is left to a shuffled join."""
    frame = written(frame, name)
    return F.broadcast(frame) if frame.count() <= rows else frame
