"""The cleaned record store: Parquet partitioned by record_type.

A stream keeps a log of its committed files in the folder that it writes to,
and readers of that folder see those files only.  So each writer has a folder
of its own in the store, and reading the store combines them.  Records that
lie in the store outside these folders are read as well.

A delivery of records has a name and a folder of its own, which counts only
once it is complete.  So a job that failed can be repeated: what it had added
is not added again, and what it had left unfinished is never read.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdrflow import schemas

WRITER = "writer_"
DELIVERIES = f"{WRITER}deliveries"
STREAM_LOG = "_spark_metadata"
# The hidden files whose records have been added.
ADOPTED = "adopted_files"


class HiddenRecordsError(RuntimeError):
    """A store holds files that a stream's log would hide from its readers."""


def batch_folder(store_path: str) -> str:
    """Where batch jobs append."""
    return f"{store_path.rstrip('/')}/{WRITER}batch"


def stream_folder(store_path: str, checkpoint_path: str) -> str:
    """Where the stream with this checkpoint appends; a restart finds the same folder."""
    name = hashlib.sha256(checkpoint_path.rstrip("/").encode()).hexdigest()[:16]
    return f"{store_path.rstrip('/')}/{WRITER}stream_{name}"


def write_store(cleaned: DataFrame, path: str, mode: str = "append") -> None:
    """Append (or write) cleaned records to the store at path, one folder per record_type."""
    _write(cleaned, batch_folder(path), mode)


def _write(cleaned: DataFrame, folder: str, mode: str) -> None:
    cleaned.select(*schemas.CLEANED_FIELDS).write.mode(mode).partitionBy("record_type").parquet(folder)


def _list(spark: SparkSession, path: str) -> list[tuple[str, str, bool]]:
    """``name, place, is_folder`` of what lies in a folder; nothing if there is no such folder."""
    root = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = root.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if not files.exists(root):
        return []
    found = [(status.getPath(), status.isDirectory()) for status in files.listStatus(root)]
    return sorted((place.getName(), place.toString(), folder) for place, folder in found)


def delivery_name(messages: DataFrame) -> str:
    """A name for a set of messages that depends on nothing but their content."""
    row = F.xxhash64(*messages.columns).cast("decimal(38,0)")
    count, total = messages.agg(F.count(F.lit(1)), F.sum(row)).first()
    return f"{count}_{int(total or 0) % 2**64:016x}"


def deliveries(spark: SparkSession, path: str) -> dict[str, str]:
    """The folder of every complete delivery in the store, by its name."""
    found = {}
    for name, place, _ in _list(spark, f"{path.rstrip('/')}/{DELIVERIES}"):
        delivery = name.partition("=")[2].rpartition(".")[0]
        if delivery not in found and any(inner == "_SUCCESS" for inner, _, _ in _list(spark, place)):
            found[delivery] = place
    return found


def write_delivery(cleaned: DataFrame, path: str, delivery: str) -> bool:
    """Add a named delivery to the store unless it is there already; says whether it was added."""
    if delivery in deliveries(cleaned.sparkSession, path):
        return False
    _write(cleaned, f"{path.rstrip('/')}/{DELIVERIES}/delivery={delivery}.{uuid.uuid4().hex}", "errorifexists")
    return True


def read_deliveries(spark: SparkSession, path: str, names=None) -> DataFrame:
    """The records of the named deliveries, or of all."""
    folders = [folder for name, folder in deliveries(spark, path).items() if names is None or name in names]
    if not folders:
        return spark.createDataFrame([], schemas.CLEANED)
    reader = spark.read.schema(schemas.CLEANED).option("basePath", f"{path.rstrip('/')}/{DELIVERIES}")
    return reader.parquet(*folders).select(*schemas.CLEANED_FIELDS)


def _parts(spark: SparkSession, path: str) -> list[DataFrame]:
    """What each writer has in the store, and what lies in the store itself, as when another tool wrote it."""
    found = _list(spark, path)
    writers = [place for name, place, folder in found if folder and name.startswith(WRITER) and name != DELIVERIES]
    folders = [place for name, place, folder in found if folder and "=" in name]
    loose = [place for name, place, folder in found if not folder and not name.startswith(("_", "."))]
    reader = spark.read.schema(schemas.CLEANED)
    parts = [reader.parquet(folder) for folder in writers]
    if any(name == DELIVERIES for name, _, _ in found):
        parts.append(read_deliveries(spark, path))
    if any(name == STREAM_LOG for name, _, _ in found):
        # Only a read of the whole folder follows the log of a stream that wrote straight into it.
        if hidden := _hidden_files(spark, path):
            raise HiddenRecordsError(
                f"{len(hidden)} files in {path}, such as {hidden[0]}, are missing from the log of the stream that "
                "wrote there and would not be read; store.adopt_hidden adds their records to the store"
            )
        return [reader.parquet(path), *parts]
    if loose:
        parts.append(reader.parquet(*loose))
    if folders:
        parts.append(reader.option("basePath", path).parquet(*folders))
    return parts or [reader.parquet(path)]


def _hidden_files(spark: SparkSession, path: str) -> list[str]:
    """Files in a store that are missing from the log of the stream that wrote straight into it."""
    known = {file.rpartition("/")[2] for file in spark.read.schema(schemas.CLEANED).parquet(path).inputFiles()}
    adopted = f"{path.rstrip('/')}/{ADOPTED}"
    if _list(spark, adopted):
        known |= {row.file for row in spark.read.schema("file string").parquet(adopted).collect()}
    hidden = []
    places = [(place, folder) for name, place, folder in _list(spark, path) if "=" in name or not folder]
    while places:
        place, folder = places.pop()
        if folder:
            places += [inner[1:] for inner in _list(spark, place)]
        elif (name := place.rpartition("/")[2]) not in known and not name.startswith(("_", ".")):
            hidden.append(place)
    return sorted(hidden)


def adopt_hidden(spark: SparkSession, path: str) -> int:
    """Add the records that a stream's log hides to the store, as a delivery, and return the number of their files.

    For a store that other jobs wrote to before a stream did.  The files
    themselves stay as they are.  Don't use it on what a failed stream left
    behind: the stream has written those records again.
    """
    hidden = _hidden_files(spark, path)
    if hidden:
        names = sorted(place.rpartition("/")[2] for place in hidden)
        records = spark.read.schema(schemas.CLEANED).option("basePath", path).parquet(*hidden)
        write_delivery(records, path, f"adopted_{hashlib.sha256(' '.join(names).encode()).hexdigest()[:16]}")
        listed = spark.createDataFrame([(name,) for name in names], "file string")
        listed.write.mode("append").parquet(f"{path.rstrip('/')}/{ADOPTED}")
    return len(hidden)


def read_store(spark: SparkSession, path: str, record_types=None) -> DataFrame:
    """All cleaned records of a store, whoever wrote them, with record_type restored from the folder names.

    Passing record_types prunes the partitions that are read.  Files that a
    stream's log would hide raise HiddenRecordsError.
    """
    df = None
    for part in _parts(spark, path):
        part = part.select(*schemas.CLEANED_FIELDS)
        df = part if df is None else df.unionByName(part)
    if record_types is not None:
        df = df.where(F.col("record_type").isin(list(record_types)))
    return df
