"""Landing raw sources as raw tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from touchline.sources.store import TableStore
from touchline.sources.tables import try_read_source

log = logging.getLogger(__name__)


def normalize_header(name: str) -> str:
    """Trim, lower-case and turn each inner space into an underscore."""
    return name.strip().lower().replace(" ", "_")


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename every column by ``normalize_header``."""
    return df.toDF(*[normalize_header(c) for c in df.columns])


def load_raw(spark: SparkSession, source_dir: str, names: list[str], store: TableStore,
             reader=None, partitions: int | None = None) -> DataFrame:
    """Write each source whole as a raw table that replaces its previous load.

    Values are kept exactly; only the column names are normalised. A source
    that cannot be found is skipped with a warning. Returns one row per
    source: ``(table_name, status, row_count)``, counted while writing.
    ``partitions`` spreads each source over that many tasks before writing:
    a gzipped export is read by a single task, and without it the raw table
    would be written, and later read, as that many large files.
    """
    reader = reader or (lambda name: try_read_source(spark, source_dir, name))
    rows = []
    for name in names:
        df = reader(name)
        if df is None:
            log.warning("skipping missing source %s", name)
            rows.append((name, "missing", None))
            continue
        df = normalize_headers(df)
        rec = store.publish(df.repartition(partitions) if partitions else df, name, "raw")
        rows.append((name, "loaded", rec.row_count))
    return spark.createDataFrame(rows, "table_name string, status string, row_count bigint")
