"""Statistical-package (SAS) datasets decoded inside Spark tasks, in parallel by file.

The file listing comes from Spark's ``binaryFile`` source with the content
column pruned, so no file body passes through the driver or sits in a row.
Each task opens its files by path and decodes them in chunks with
``pandas.read_sas`` (SAS7BDAT or transport format), so memory stays bounded
by the chunk size however large a file is.  A file is decoded by one task.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StructType


def _open(path: str):
    if path.startswith("file:"):
        from starloom.session import local_path
        return open(local_path(path), "rb")
    import pyarrow.fs as pafs
    fs, inner = pafs.FileSystem.from_uri(path)
    return fs.open_input_file(inner)


def read_sas(spark: SparkSession, path: str, schema: StructType, glob: str = "*.sas7bdat",
             fmt: str | None = None, chunk_rows: int = 100_000, encoding: str = "utf-8") -> DataFrame:
    """Rows of every dataset matching ``glob`` under ``path`` (recursively), typed by ``schema``.

    Columns are matched by name case-insensitively; missing ones are NULL.
    Blank character values, SAS's missing text, become NULL.  ``fmt`` is
    ``"sas7bdat"`` or ``"xport"`` (default: from the file suffix).
    """
    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
               .option("pathGlobFilter", glob).load(path).select("path"))
    n = max(1, listing.count())
    listing = listing.repartition(n, "path")
    names = schema.fieldNames()
    numeric = {f.name for f in schema.fields if isinstance(f.dataType, DoubleType)}

    def decode(batches):
        for pdf in batches:
            for p in pdf["path"]:
                kind = fmt or ("xport" if p.lower().endswith((".xpt", ".xport")) else "sas7bdat")
                with _open(p) as fh:
                    reader = pd.read_sas(fh, format=kind, chunksize=chunk_rows, encoding=encoding)
                    for chunk in reader:
                        chunk.columns = [str(c).lower() for c in chunk.columns]
                        out = pd.DataFrame(index=chunk.index)
                        for c in names:
                            if c not in chunk.columns:
                                out[c] = None
                            elif c in numeric:
                                v = pd.to_numeric(chunk[c], errors="coerce").astype("float64")
                                # Transport files store zero as IBM zero, which decodes to the
                                # smallest IBM magnitude (about 5.4e-79); nothing real is that small.
                                out[c] = v.mask(v.abs() < 6e-79, 0.0) if kind == "xport" else v
                            else:
                                s = chunk[c].astype("object")
                                s = s.map(lambda v: v.decode(encoding) if isinstance(v, bytes) else v)
                                out[c] = s.map(lambda v: None if v is None or (isinstance(v, float) and v != v)
                                               or (isinstance(v, str) and v.strip() == "") else str(v).rstrip())
                        yield out[names]
                if hasattr(reader, "close"):
                    reader.close()

    return listing.mapInPandas(decode, schema)


def land_raw(df: DataFrame, out: str, partition_cols: list[str] | None = None) -> None:
    """Land decoded rows as raw Parquet, optionally in folders by ``partition_cols``."""
    if partition_cols:
        (df.hint("rebalance", *partition_cols).write.mode("overwrite")
         .partitionBy(*partition_cols).parquet(out))
    else:
        df.write.mode("overwrite").parquet(out)
