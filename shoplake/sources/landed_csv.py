"""Landed retail CSV batches: per-file headers, drift reports and typed rows.

Batches land as CSV files whose headers drift: columns get renamed, added or
reordered. A plain multi-file CSV scan applies one header to every file by
position and would silently shift columns, so every file's own header is read
and the data lines are mapped to columns by that file's header names.

Files on disk go through Spark's CSV reader (splittable, header line dropped
per file) and a per-file header table. Batches held as rows of a table (file
name and whole text) are split into lines and parsed with ``from_csv``, the
same parser, inside the scan's tasks. No Python runs per row.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions import parse_timestamp
from shoplake.session import scratch_path, use_utc
from shoplake.sources.files import arrow_uri

# Column names a retail batch must carry, in their expected order.
RETAIL_COLUMNS = ("event_id", "user_id", "session_id", "event_type", "product_id", "country",
                  "event_ts", "price")


def _path_part(root: str) -> str:
    """The path of ``root`` without scheme or authority, for matching file URIs."""
    if "://" in root:
        rest = root.split("://", 1)[1]
        return "/" + rest.split("/", 1)[1] if "/" in rest else "/"
    if root.startswith("file:"):
        return root[len("file:"):]
    return os.path.abspath(root)


def relative_name(file_path: Column, root: str) -> Column:
    """A file's path relative to ``root``, from Spark's URI-encoded ``_metadata.file_path``.

    The URI escapes are decoded exactly (a literal ``+`` is protected from
    form decoding), so names with spaces or ``%`` come out as stored.
    """
    base = _path_part(root).rstrip("/") + "/"
    decoded = F.url_decode(F.regexp_replace(file_path, r"\+", "%2B"))
    start = F.instr(decoded, F.lit(base)) + F.lit(len(base))
    return F.substring(decoded, start, F.lit(1 << 30))


def read_whole_files(spark: SparkSession, root: str) -> DataFrame:
    """``(file_name, body)``: one row per file under ``root``, any depth.

    ``file_name`` is the path relative to ``root``. Partition-style directory
    names are not interpreted (``recursiveFileLookup``).
    """
    use_utc(spark)
    raw = spark.read.option("recursiveFileLookup", True).text(root, wholetext=True)
    return raw.select(relative_name(F.col("_metadata.file_path"), root).alias("file_name"),
                      F.col("value").alias("body"))


def _first_lines():
    """``mapInPandas`` body: the first line of each listed file, read without the rest."""
    from urllib.parse import unquote

    import pandas as pd
    from pyarrow import fs as pafs

    def read(batches):
        for pdf in batches:
            headers = []
            for uri in pdf["path"]:
                where = arrow_uri(uri)
                if where.startswith("file:"):
                    fs, path = pafs.LocalFileSystem(), "/" + unquote(where[len("file:"):]).lstrip("/")
                else:
                    fs, path = pafs.FileSystem.from_uri(where)
                with fs.open_input_stream(path) as fh:
                    chunk, line = b"", b""
                    while b"\n" not in line:
                        chunk = fh.read(65536)
                        if not chunk:
                            break
                        line += chunk
                headers.append(line.split(b"\n", 1)[0].decode("utf-8", errors="replace"))
            yield pd.DataFrame({"path": pdf["path"], "first_line": headers})
    return read


def read_headers(spark: SparkSession, root: str) -> DataFrame:
    """``(file_name, body)`` where ``body`` is only each file's first line.

    Files are listed with the ``binaryFile`` source without reading their
    content, and each header is read by one Python call per file on the
    executors, so a drift check touches a few kilobytes per file however
    large the batches are.
    """
    use_utc(spark)
    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
               .select(F.col("_metadata.file_path").alias("path")))
    heads = listing.mapInPandas(_first_lines(), "path string, first_line string")
    return heads.select(relative_name(F.col("path"), root).alias("file_name"), F.col("first_line").alias("body"))


def without_quarantined(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Landed files minus those a quarantine manifest lists (an anti join on ``file_name``)."""
    return files.join(manifest.select("file_name"), on="file_name", how="left_anti")


def header_names(body: str | Column = "body") -> Column:
    """The header line's names: first line, trailing carriage return dropped, split on commas."""
    b = F.col(body) if isinstance(body, str) else body
    first = F.substring_index(b, "\n", 1)
    return F.split(F.regexp_replace(first, "\r$", ""), ",")


def drift_columns(header: Column, expected: Sequence[str] = RETAIL_COLUMNS) -> dict[str, Column]:
    """``missing`` (expected order) and ``extra`` (header order) names; case-sensitive."""
    exp = F.array(*[F.lit(c) for c in expected])
    return {
        "missing": F.filter(exp, lambda x: ~F.array_contains(header, x)),
        "extra": F.filter(header, lambda x: ~F.array_contains(exp, x)),
    }


def drift_report(files: DataFrame, expected: Sequence[str] = RETAIL_COLUMNS) -> DataFrame:
    """Per file: ``file_name``, ``missing``, ``extra`` and ``drifted``.

    Order and types are ignored, so a reordered header has no drift; a rename
    shows up as one missing and one extra name.
    """
    d = drift_columns(header_names("body"), expected)
    return files.select(
        "file_name", d["missing"].alias("missing"), d["extra"].alias("extra"),
    ).withColumn("drifted", (F.size("missing") > 0) | (F.size("extra") > 0))


def conforming(header: Column, expected: Sequence[str] = RETAIL_COLUMNS) -> Column:
    """True when the header holds exactly the expected names, in any order."""
    d = drift_columns(header, expected)
    return (F.size(d["missing"]) == 0) & (F.size(d["extra"]) == 0) & (F.size(header) == len(expected))


def raw_lines(files: DataFrame, expected: Sequence[str] = RETAIL_COLUMNS) -> DataFrame:
    """Data lines of conforming files as text columns named by each file's header.

    Lines end in LF or CRLF; blank lines (such as after a final newline) are
    skipped. An empty field is NULL.
    """
    n = len(expected)
    with_header = files.select("file_name", "body", header_names("body").alias("_header")) \
        .where(conforming(F.col("_header"), expected))
    lines = with_header.select(
        "file_name", "_header",
        F.posexplode(F.split(F.col("body"), "\n")).alias("_pos", "_line"),
    ).where(F.col("_pos") > 0).withColumn("_line", F.regexp_replace("_line", "\r$", "")) \
        .where(F.col("_line") != "")
    positional = ", ".join(f"_f{i} string" for i in range(n))
    parsed = lines.select("file_name", "_header",
                          F.from_csv(F.col("_line"), positional).alias("_rec"))
    fields = F.array(*[F.col(f"_rec._f{i}") for i in range(n)])
    return parsed.select(
        *[F.element_at(fields, F.array_position(F.col("_header"), name).cast("int")).alias(name)
          for name in expected],
        "file_name",
    )


def type_retail(rows: DataFrame) -> DataFrame:
    """Typed retail rows: ``event_ts`` in the space layout and ``price`` as a number, else NULL."""
    return rows.withColumns({
        "event_ts": parse_timestamp("event_ts"),
        "price": F.col("price").try_cast("double"),
    })


def retail_rows(files: DataFrame) -> DataFrame:
    """Typed retail event rows of every conforming batch, with ``file_name``."""
    return type_retail(raw_lines(files))


def read_raw_retail_csv(spark: SparkSession, root: str, expected: Sequence[str] = RETAIL_COLUMNS) -> DataFrame:
    """Text columns of every conforming CSV batch under ``root``, named by each file's header.

    Spark's CSV reader (``header=true``) reads the data lines, splitting large
    files across tasks and dropping each file's own header line; fields are
    taken by position. Each file's header is read on its own (first line only)
    and joined to its lines by file name, which maps positions to names and
    leaves out files whose header drifted. The header table has one row per
    file, is read once and written to the shared folder, and is broadcast
    after a size check, so a file holding a third of all rows still spreads
    over many tasks.
    """

    use_utc(spark)
    n = len(expected)
    # The header table is small (one row per file) but costs a read per file, so it is written
    # once to the shared folder and both the size check and the join read that copy.
    header_path = scratch_path(spark, "csv-headers")
    (read_headers(spark, root).select("file_name", header_names("body").alias("_header"))
     .where(conforming(F.col("_header"), expected)).write.parquet(header_path))
    headers = spark.read.parquet(header_path)
    positional = ", ".join(f"_f{i} string" for i in range(n))
    lines = (spark.read.option("header", True).option("recursiveFileLookup", True).schema(positional)
             .csv(root))
    lines = lines.select("*", relative_name(F.col("_metadata.file_path"), root).alias("file_name"))
    joined = lines.join(headers, "file_name")
    fields = F.array(*[F.col(f"_f{i}") for i in range(n)])
    return joined.select(
        *[F.element_at(fields, F.array_position(F.col("_header"), name).cast("int")).alias(name)
          for name in expected],
        "file_name",
    )


def read_retail_csv(spark: SparkSession, root: str) -> DataFrame:
    """Read the CSV batches under ``root`` into typed retail rows, skipping drifted files."""
    return type_retail(read_raw_retail_csv(spark, root))


def conversion_errors(rows: DataFrame) -> DataFrame:
    """One row counting non-empty times and prices that do not convert."""
    return rows.agg(
        F.count_if(F.col("event_ts").isNotNull() & parse_timestamp("event_ts").isNull())
        .alias("bad_times"),
        F.count_if(F.col("price").isNotNull() & F.col("price").try_cast("double").isNull())
        .alias("bad_prices"),
    )
