"""File sources and sinks: collector CSV batches, the consolidated dataset, JSON documents and
STIX bundle text.

Writers never delete: every run writes to a folder or file names it has not used before (Spark's
part files carry a unique job id), and "replacing" a dataset means writing a new snapshot
folder that readers pick as the latest.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from threatlens.functions import dates
from threatlens.functions.sentiment import sentiment_text

# CSV header names of the collector's batch files, in its column order.
CSV_HEADER = ["Sender ID", "Date", "Message", "Sentiment", "Compound_Sentiment", "Channel Name",
              "Affiliated Channel", "URLs", "IP_Addresses", "Hashes"]
# Our column names for the same fields, in the same order.
BATCH_FIELDS = ["sender_id", "date", "message", "sentiment", "compound_sentiment", "channel_name",
                "affiliated_channel", "urls", "ip_addresses", "hashes"]
HEADER_TO_FIELD = dict(zip(CSV_HEADER, BATCH_FIELDS))

# Options that keep multi-line text, doubled quotes, backslashes and edge spaces intact.
CSV_WRITE_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8",
                     "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
CSV_READ_OPTIONS = {"header": "false", "multiLine": "true", "quote": '"', "escape": '"',
                    "encoding": "UTF-8", "ignoreCorruptFiles": "true",
                    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                    "mode": "PERMISSIVE"}


def new_snapshot() -> str:
    """A folder name that no run has used; later ones sort last."""
    return f"snapshot-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def snapshots(spark: SparkSession, root: str, prefix: str = "snapshot-") -> list[str]:
    """Names of the complete snapshots under ``root``, oldest first."""
    fs, p = _hadoop_fs(spark, root)
    return sorted(s.getPath().getName() for s in (fs.listStatus(p) if fs.exists(p) else [])
                  if s.isDirectory() and s.getPath().getName().startswith(prefix)
                  and fs.exists(s.getPath().suffix("/_SUCCESS")))


def has_snapshot(spark: SparkSession, root: str) -> bool:
    """Whether anything was saved under ``root`` yet."""
    return bool(snapshots(spark, root))


def latest_snapshot(spark: SparkSession, root: str) -> str:
    """The newest complete snapshot folder under ``root``."""
    names = snapshots(spark, root)
    if not names:
        raise FileNotFoundError(f"no complete snapshot under {root}")
    return f"{root.rstrip('/')}/{names[-1]}"


def write_json_document(df: DataFrame, root: str) -> str:
    """Save a one-row frame as one JSON document in a new snapshot under ``root``; readers take
    the latest snapshot, so a later save replaces the document without deleting files."""
    path = f"{root.rstrip('/')}/{new_snapshot()}"
    df.coalesce(1).write.option("ignoreNullFields", "false").json(path)
    return path


def _is_dataset(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_fs(spark, path)
    return fs.isFile(p) or fs.exists(p.suffix("/_SUCCESS"))


def read_json_document(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a saved JSON document (or the latest snapshot when ``path`` is a snapshot root)."""
    target = path if _is_dataset(spark, path) else latest_snapshot(spark, path)
    return spark.read.schema(schema).option("multiLine", "true").json(target)


def write_snapshot(df: DataFrame, root: str) -> str:
    """Write ``df`` as a new Parquet snapshot under ``root``; readers take the newest one."""
    path = f"{root.rstrip('/')}/{new_snapshot()}"
    df.write.parquet(path)
    return path


def commit_tables(tables: dict[str, DataFrame], root: str) -> str:
    """Write several tables as one snapshot under ``root``.

    The snapshot counts only once all of them are written, so readers never see one table of this run
    beside another of an earlier run.
    """
    path = f"{root.rstrip('/')}/{new_snapshot()}"
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}")
        spark = df.sparkSession
    fs, p = _hadoop_fs(spark, f"{path}/_SUCCESS")
    fs.create(p).close()
    return path


def consolidate(batches: DataFrame, root: str) -> str:
    """Write every batch row once per occurrence as a dataset partitioned by day (null for
    invalid dates), as a new snapshot that replaces earlier ones for readers."""
    path = f"{root.rstrip('/')}/{new_snapshot()}"
    day = F.to_date(dates.parse_collector_date("date"))
    # Days of usual size get one file; the rebalance splits a day that holds much of the data.
    (batches.withColumn("day", day).hint("rebalance", "day")
     .write.partitionBy("day").parquet(path))
    return path


def read_consolidated(spark: SparkSession, path: str) -> DataFrame:
    target = path if _is_dataset(spark, path) else latest_snapshot(spark, path)
    return spark.read.parquet(target)


def batch_records(enriched: DataFrame) -> DataFrame:
    """The collector's ten text fields of enriched rows, lists comma-joined.

    ``sentiment`` may be a score struct (written in the collector's dict form) or text.
    """
    sent = F.col("sentiment")
    if dict(enriched.dtypes).get("sentiment", "string").startswith("struct"):
        sent = sentiment_text("sentiment")
    comp = F.col("compound_sentiment").cast("string") if "compound_sentiment" in enriched.columns \
        else F.col("sentiment.compound").cast("string")
    return enriched.select(
        F.col("sender_id").cast("string"), F.col("date").cast("string"), "message",
        sent.alias("sentiment"), comp.alias("compound_sentiment"), "channel_name",
        "affiliated_channel",
        F.array_join("urls", ",").alias("urls"), F.array_join("ips", ",").alias("ip_addresses"),
        F.array_join("hashes", ",").alias("hashes"))


def write_message_batches(enriched: DataFrame, root: str, batch_size: int = 100) -> str:
    """Append CSV batch files of at most ``batch_size`` rows under ``root``; names never repeat."""
    path = f"{root.rstrip('/')}/run-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    recs = batch_records(enriched)
    header_named = recs.select(*[F.col(f).alias(h) for f, h in zip(BATCH_FIELDS, CSV_HEADER)])
    (header_named.write.mode("append").options(**CSV_WRITE_OPTIONS)
     .option("maxRecordsPerFile", batch_size).csv(path))
    return path


def _text_lines(spark: SparkSession, root: str) -> DataFrame:
    return (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv")
            .option("ignoreCorruptFiles", "true").text(root))


def _first_lines(spark: SparkSession, root: str) -> DataFrame:
    """The first line (``header``) of every CSV file under ``root`` that has one."""
    lines = _text_lines(spark, root).select(
        _relative(spark, root, F.col("_metadata.file_path")).alias("batch_file"), "value",
        F.monotonically_increasing_id().alias("seq"))
    return lines.groupBy("batch_file").agg(F.min_by("value", "seq").alias("header"))


def batch_files(spark: SparkSession, root: str) -> DataFrame:
    """Every CSV file under ``root`` (``batch_file``) and whether it is ``readable``: it has a header that
    names a message column. A file without records can be readable, an empty one is not.

    The names come from the listing that Spark makes of the folder, as its readers skip empty files.
    """
    names = spark.createDataFrame([(name,) for name in _text_lines(spark, root).inputFiles()], "file string")
    listed = names.select(_relative(spark, root, F.col("file")).alias("batch_file"))
    named = F.col("header").rlike('(^|,)"?Message"?(,|$)')
    return listed.join(_first_lines(spark, root), "batch_file", "left").select(
        "batch_file", F.coalesce(named, F.lit(False)).alias("readable"))


def read_message_batches(spark: SparkSession, root: str, pattern: str = "**/*.csv",
                         with_file: bool = True) -> DataFrame:
    """Read every batch CSV under ``root`` into one table, aligning columns by header name.

    Files are read once, without a header: multi-line CSV files are not split, so each file's
    records stay in order within one task, and its first record is its header. Every field is
    mapped to the column its file's header names, so files with other column orders or
    without a column line up (a missing column is null). Files whose header lacks a Message
    column, or that cannot be read, give no rows; ``batch_files`` tells which these are.
    """
    widest = _first_lines(spark, root).agg(F.max(F.size(F.split("header", ",")))).first()[0] or 1
    cols = [f"_c{i}" for i in range(widest)]
    schema = ", ".join(f"{c} string" for c in cols)
    raw = (spark.read.options(**CSV_READ_OPTIONS).option("recursiveFileLookup", "true")
           .option("pathGlobFilter", "*.csv").schema(schema).csv(root)
           .withColumn("_path", F.input_file_name())
           .withColumn("_seq", F.monotonically_increasing_id()))
    pos = F.row_number().over(Window.partitionBy("_path").orderBy("_seq")) - 1
    numbered = raw.withColumn("_pos", pos)
    headers = numbered.where(F.col("_pos") == 0).select(
        "_path", *[F.col(c).alias("h" + c) for c in cols])
    body = numbered.where(F.col("_pos") > 0).join(headers, "_path")
    body = body.where(F.array_contains(F.array(*[F.col("h" + c) for c in cols]), "Message"))
    mapped = {field: F.coalesce(*[F.when(F.col("h" + c) == header, F.col(c)) for c in cols])
              for header, field in HEADER_TO_FIELD.items()}
    out = body.select(_relative(spark, root, F.col("_path")).alias("batch_file"), F.col("_pos").cast("long").alias("row_no"),
                      *[mapped[f].alias(f) for f in BATCH_FIELDS])
    return out if with_file else out.drop("batch_file")


def _relative(spark: SparkSession, root: str, path: Column) -> Column:
    """A file's path below ``root``. Spark gives the whole path as a URL."""
    fs, p = _hadoop_fs(spark, root)
    plain = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    start = _strip_scheme(F.lit(fs.makeQualified(p).toString().rstrip("/") + "/"))
    return F.substr(_strip_scheme(plain), F.length(start) + 1)


def _strip_scheme(c):
    return F.regexp_replace(c, "^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?", "")


def write_bundles(bundles: DataFrame, root: str) -> str:
    """Write each bundle's JSON as one line of text under a new folder."""
    path = f"{root.rstrip('/')}/bundles-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    bundles.select("json").write.text(path)
    return path


def write_lines(lines: DataFrame, root: str) -> str:
    """Write each ``value`` as a line of text, ordered by ``part`` and ``id``, under a new folder.

    The part files hold the lines in order: read one after another they are a single document.
    """
    path = f"{root.rstrip('/')}/bundle-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    lines.orderBy("part", "id").select("value").write.text(path)
    return path


def read_bundle_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per bundle line: its id, object count and whether it parses as a bundle."""
    schema = "type string, id string, objects array<string>"
    parsed = spark.read.text(path).withColumn("_b", F.from_json("value", schema))
    return parsed.select(
        F.col("_b.id").alias("bundle_id"), F.size("_b.objects").cast("long").alias("object_count"),
        ((F.col("_b.type") == "bundle") & F.col("_b.id").isNotNull()
         & F.col("_b.objects").isNotNull()).alias("valid"))
