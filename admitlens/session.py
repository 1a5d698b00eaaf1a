"""Session settings and the shared folder where jobs write their tables.

Jobs write intermediate and result tables under the folder the cluster names
in ``spark.checkpoint.dir`` (a shared file system on a real cluster), so a lost
executor never loses a written table and lineage can be cut with
``DataFrame.checkpoint``.  Only a local session with no such setting gets a
private folder of its own.
"""

from __future__ import annotations

import atexit
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

_LOCAL_ROOT: dict[str, str] = {}

# Intermediate tables this process has written and not yet removed.
_SCRATCH_TABLES: dict[str, SparkSession] = {}


def build_session(master: str = "local[*]", app_name: str = "admitlens",
                  shuffle_partitions: int = 8) -> SparkSession:
    """A session with the settings the jobs assume (UTC, AQE, no UI)."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    ensure_work_root(spark)
    return spark


def ensure_work_root(spark: SparkSession) -> str:
    """Return the shared work folder, setting a private one for a local session only."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        current = sc.getCheckpointDir()
        if current:
            root = current
        elif sc.master.startswith("local"):
            key = sc.applicationId
            if key not in _LOCAL_ROOT:
                _LOCAL_ROOT[key] = tempfile.mkdtemp(prefix="admitlens-")
            root = _LOCAL_ROOT[key]
            spark.conf.set("spark.checkpoint.dir", root)
        else:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of a job; nothing else ever writes there."""
    return f"{ensure_work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared work folder and read it back.

    One job writes it (``DataFrame.checkpoint`` on an unpersisted plan runs the
    plan twice), lineage is cut, and the read-back carries file statistics the
    planner uses for join choices.  The read-back is given the known schema,
    so no job opens file footers to infer it.  The folder is new and used only
    here.
    """
    return scratch_table(df)[0]


def scratch_table(df: DataFrame) -> tuple[DataFrame, str]:
    """``checkpointed`` that also gives the table's folder, for ``remove_scratch_table``."""
    spark = df.sparkSession
    path = f"{ensure_work_root(spark)}/materialized/{uuid.uuid4().hex}"
    _SCRATCH_TABLES[path] = spark
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path), path


def remove_scratch_table(path: str) -> None:
    """Delete an intermediate table of this process that no later plan reads."""
    spark = _SCRATCH_TABLES.pop(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


@atexit.register
def remove_scratch_tables() -> None:
    """Delete the intermediate tables left when the process ends, if its session still runs."""
    for path, spark in list(_SCRATCH_TABLES.items()):
        if spark.sparkContext._jsc is not None:
            remove_scratch_table(path)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (which must not exist) and return it read back.

    The read-back is given the known schema, so no job opens file footers.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# A broadcast side is copied to every executor and held in memory there, so it
# is checked against both a row and a byte budget before it is hinted.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def value_bytes(kind: T.DataType, value: Column) -> Column:
    """Rough size of a value: its bytes for text, that of its contents for arrays, maps and structs, else 8."""
    if isinstance(kind, (T.StringType, T.BinaryType)):
        size = F.octet_length(value)
    elif isinstance(kind, T.ArrayType):
        if isinstance(kind.elementType, (T.StringType, T.BinaryType, T.ArrayType, T.MapType, T.StructType)):
            size = F.aggregate(value, F.lit(0).cast("bigint"), lambda total, x: total + value_bytes(kind.elementType, x))
        else:
            size = 8 * F.size(value)
    elif isinstance(kind, T.MapType):
        size = (value_bytes(T.ArrayType(kind.keyType), F.map_keys(value))
                + value_bytes(T.ArrayType(kind.valueType), F.map_values(value)))
    elif isinstance(kind, T.StructType):
        size = sum((value_bytes(f.dataType, value[f.name]) for f in kind.fields), F.lit(0))
    else:
        size = F.lit(8)
    return F.greatest(F.coalesce(size, F.lit(0)), F.lit(0)).cast("bigint")


def estimated_bytes(df: DataFrame) -> Column:
    """A rough size of ``df``: 16 bytes a row and those of its values.

    Compared with a budget well below executor memory, it keeps sides whose
    texts or arrays grow with the data from being broadcast.
    """
    return F.sum(sum((value_bytes(f.dataType, F.col(f"`{f.name}`")) for f in df.schema.fields), F.lit(16)).cast("bigint"))


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                    max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Broadcast ``df`` only after measuring it; beyond either budget leave the join to the planner.

    One aggregate job counts the rows and estimates their bytes; a side over
    budget is joined by shuffle (with AQE's skew handling), never broadcast.
    """
    row = df.agg(F.count(F.lit(1)).alias("n"), estimated_bytes(df).alias("b")).head()
    n, size = row["n"], row["b"] or 0
    return F.broadcast(df) if n <= max_rows and size <= max_bytes else df


# Rows that one task sorts or writes, by ``estimated_bytes``.
PART_BYTES = 32 * 1024 * 1024


def part_count(df: DataFrame) -> int:
    """Partitions of about ``PART_BYTES`` that ``df`` fills."""
    return max(1, -(-(df.agg(estimated_bytes(df)).head()[0] or 0) // PART_BYTES))


def even_parts(df: DataFrame, *keys: str, parts: int | None = None) -> DataFrame:
    """``df`` in ``parts`` (else ``part_count``) even partitions, cut by ``keys`` and then by storage order.

    A partitioned write sorts what each task holds.  Input files and groups of
    any size are cut here, so that a larger table takes more tasks, not larger
    ones, and a key's rows still lie in as few partitions as hold them.
    """
    placed = df.withColumn("_stored_at", F.monotonically_increasing_id())
    return placed.repartitionByRange(parts or part_count(df), *[F.col(f"`{k}`") for k in keys],
                                     "_stored_at").drop("_stored_at")
