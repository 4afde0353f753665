"""Table access: Parquet feeds, CSV feeds read by header, and atomic outputs.

Stored outputs count once their writer has marked them as finished, so a
reader sees either no table or a complete one, and a job stopped halfway
leaves nothing that a rerun would mistake for output.  Each
output folder is named by a fingerprint of the inputs it was built from, so a
rerun over unchanged inputs finds the finished table and new input files lead
to a fresh build.
"""

from __future__ import annotations

import hashlib
import uuid
from concurrent.futures import ThreadPoolExecutor
from fnmatch import fnmatchcase
from functools import reduce
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside import __version__

_HEADERS_AT_ONCE = 16


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """Where input table ``name`` lives under ``root``.

    ``<name>.parquet`` (a file or folder) is preferred; otherwise CSV as
    ``<name>.csv`` or a folder ``<name>/`` of CSV files.  With none present
    the Parquet path is returned, so the read fails with Spark's own message.
    """
    base = root.rstrip("/")
    for candidate in (f"{base}/{name}.parquet", f"{base}/{name}.csv", f"{base}/{name}"):
        if path_exists(spark, candidate):
            return candidate
    return f"{base}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read input table ``name`` under ``root``: Parquet, or CSV bound by header name.

    CSV files are read under their own header with the table's declared
    schema (``courtside.sources.schemas``); a feed without a ``source_file``
    column gets the file name in it.
    """
    path = table_path(spark, root, name)
    if path.endswith(".parquet"):
        return spark.read.parquet(path)
    from courtside.sources import schemas
    columns = schemas.columns(name)
    glob = None if path.endswith(".csv") else "*.csv"
    return read_csv_by_header(spark, path, columns, glob=glob)


def read_csv_by_header(spark: SparkSession, path: str, columns: dict[str, T.DataType],
                       glob: str | None = None, with_source: bool = False, standard: bool = False) -> DataFrame:
    """Read CSV files with a header and bind columns by name, not position.

    Every column is read as text under the file's own header and then cast
    with ``try_cast``, so a file whose columns come in another order, or that
    lacks some of them, still lands in the right columns (absent ones are
    null).  Files of one folder may differ in their headers: those that share
    one are read together.  An absent ``source_file`` is the name in the file's
    ``source_file=<name>`` folder, if it lies in one, and else the file name.
    Empty fields and ``NA`` are missing; blanks around values are kept (names
    can end in one).  ``glob`` filters file names (for example
    ``*_matches_*.csv``); ``with_source`` adds ``source_file``; ``standard``
    reads fields as RFC 4180 has them, with doubled quotes and line breaks, for
    which Spark can't split files.
    """
    reader = with_csv_options(spark.read)
    if standard:
        reader = reader.option("multiLine", True).option("escape", '"')
    by_header = files_by_header(spark, path, glob)
    if len(by_header) > 1:
        parts = [bind_by_name(reader.csv(files), columns, with_source) for files in by_header.values()]
        return reduce(DataFrame.unionByName, parts)
    if glob:
        reader = reader.option("pathGlobFilter", glob).option("recursiveFileLookup", True)
    return bind_by_name(reader.csv(path), columns, with_source)


def files_by_header(spark: SparkSession, path: str, glob: str | None = None) -> dict[str, list[str]]:
    """The files under ``path`` by their first line, which alone is read of each; empty files are left out."""
    jvm, fs, jpath = _filesystem(spark, path)
    if not fs.exists(jpath):
        return {}
    found, files = [], fs.listFiles(jpath, True)
    while files.hasNext():
        file = files.next().getPath()
        if file.getName()[0] not in "._" and fnmatchcase(file.getName(), glob or "*"):
            found.append(file)

    def header(file) -> str | None:
        lines = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(file), "UTF-8"))
        try:
            return lines.readLine()
        finally:
            lines.close()

    by_header: dict[str, list[str]] = {}
    with ThreadPoolExecutor(_HEADERS_AT_ONCE) as pool:
        for file, line in zip(found, pool.map(header, found), strict=True):
            if line:
                by_header.setdefault(line, []).append(file.toString())
    return by_header


def with_csv_options(reader):
    """Options of every CSV read, batch or stream: a header, all text, ``NA`` and empty
    fields (quoted or not) missing, blanks around values kept."""
    return (reader.option("header", True).option("nullValue", "NA").option("emptyValue", None)
            .option("enforceSchema", False).option("inferSchema", False)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))


def bind_by_name(raw: DataFrame, columns: dict[str, T.DataType], with_source: bool = False) -> DataFrame:
    """Select and ``try_cast`` the declared ``columns`` of text columns read under their header.

    Absent columns are null; an absent ``source_file`` is the name in the folder ``source_file=<name>``
    or else the file name.
    """
    present = set(raw.columns)
    cols = []
    for name, dtype in columns.items():
        if name in present:
            c = F.col(f"`{name}`")
            cols.append((c if isinstance(dtype, T.StringType) else c.try_cast(dtype)).alias(name))
        elif name == "source_file":
            cols.append(_source_name().alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    if with_source and "source_file" not in columns:
        cols.append(_source_name().alias("source_file"))
    return raw.select(*cols)


def _source_name() -> Column:
    """Name of the source a row was read from. Paths come with special characters as percent signs and digits,
    and the values in folder names were stored that way before."""
    def plain(name: Column) -> Column:
        return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))

    folder = F.regexp_extract("_metadata.file_path", "/source_file=([^/]+)/[^/]*$", 1)
    return F.when(folder != "", plain(plain(folder))).otherwise(plain(F.col("_metadata.file_name")))


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return jvm, fs, jpath


def code_digest() -> str:
    """Hash of this library's source, so a changed job never reuses old outputs.

    The corpus operators take no part, as no stored table depends on them.
    """
    digest = hashlib.sha256(__version__.encode())
    package = Path(__file__).resolve().parent.parent
    for source in sorted(p for p in package.rglob("*.py") if p.parent.name != "llm"):
        digest.update(str(source.relative_to(package)).encode())
        digest.update(source.read_bytes())
    return digest.hexdigest()


def input_fingerprint(spark: SparkSession, paths: list[str], salt: str = "") -> str:
    """Hash of the listed inputs' file names, sizes and modification times, and the code."""
    digest = hashlib.sha256(f"{code_digest()}|{salt}".encode())
    for path in sorted(paths):
        jvm, fs, jpath = _filesystem(spark, path)
        if not fs.exists(jpath):
            digest.update(f"{path}|missing".encode())
            continue
        files = fs.listFiles(jpath, True)
        entries = []
        while files.hasNext():
            st = files.next()
            entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
        for entry in sorted(entries):
            digest.update(entry.encode())
    return digest.hexdigest()[:20]


def stored_path(base: str, name: str, fingerprint: str) -> str:
    return f"{base.rstrip('/')}/{name}/{fingerprint}"


def path_exists(spark: SparkSession, path: str) -> bool:
    _, fs, jpath = _filesystem(spark, path)
    return bool(fs.exists(jpath))


_FINISHED = "_finished-"


def published(spark: SparkSession, path: str) -> str | None:
    """Folder with the rows of the stored table ``path``; None if no writer has finished it."""
    _, fs, jpath = _filesystem(spark, path)
    if not fs.exists(jpath):
        return None
    marks = [(st.getModificationTime(), st.getPath().getName()) for st in fs.listStatus(jpath)
             if st.getPath().getName().startswith(_FINISHED)]
    return f"{path}/{min(marks)[1].removeprefix(_FINISHED)}" if marks else None


def publish(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Store ``df`` as table ``path`` unless it is already there; return the folder with its rows.

    Every writer fills a folder of its own under ``path`` and then adds an
    empty mark beside it.  Readers take the folder that was marked first, so
    several writers at once, or one that stopped halfway, never disturb each
    other.  Nothing is renamed, which object stores would do by copying.
    """
    spark = df.sparkSession
    found = published(spark, path)
    if found:
        return found
    version = uuid.uuid4().hex
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path}/{version}")
    _, fs, mark = _filesystem(spark, f"{path}/{_FINISHED}{version}")
    fs.create(mark, False).close()
    return published(spark, path)


def append_log_entry(spark: SparkSession, folder: str, seq: int, text: str) -> None:
    """Add entry ``seq`` to an append-only log folder (temporary name, then rename).

    Entries are never rewritten or removed; the newest is the one with the
    greatest sequence number.
    """
    jvm, fs, jdst = _filesystem(spark, f"{folder.rstrip('/')}/{seq:012d}.log")
    if fs.exists(jdst):
        return
    tmp = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/.{seq:012d}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    out.write(bytearray(text.encode()))
    out.close()
    if not fs.rename(tmp, jdst):
        fs.delete(tmp, False)
        if not fs.exists(jdst):
            raise RuntimeError(f"could not add log entry {seq} in {folder}")


def latest_log_entry(spark: SparkSession, folder: str) -> tuple[int, str] | None:
    """The (sequence, text) of the newest entry in a log folder, if any."""
    jvm, fs, jdir = _filesystem(spark, folder)
    if not fs.exists(jdir):
        return None
    names = [st.getPath().getName() for st in fs.listStatus(jdir)]
    seqs = sorted(int(n[:-4]) for n in names if n.endswith(".log") and not n.startswith("."))
    if not seqs:
        return None
    _, fs, jpath = _filesystem(spark, f"{folder.rstrip('/')}/{seqs[-1]:012d}.log")
    stream = fs.open(jpath)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return seqs[-1], "\n".join(lines)
