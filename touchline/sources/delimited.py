"""Reading sources from delimited text exports (CSV or TSV, gzipped or plain).

Files are parsed on the executors; the driver only lists file names and
receives one row of type-inference flags per table. Gzip files cannot be
split, so each is one task: many smaller files read faster than one large one.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.sources.loader import normalize_headers

# Text that means "no value" in the exports, besides an empty field.
MISSING_TOKENS = ["NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None"]
# Clickstream file patterns, in order of preference.
CLICKSTREAM_PATTERNS = ["*.tsv.gz", "*.tsv", "*.csv.gz", "*.csv"]
# A whole number, optionally signed.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
# A number with a decimal point or an exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.[0-9]*|\.[0-9]+|[0-9]+(?=[eE]))([eE][+-]?[0-9]+)?$"
# Digits padded with zeros, as in codes and ids.
PADDED_TEXT = r"^[+-]?0[0-9]"
# A whole number without such zeros.
UNPADDED_TEXT = r"^[+-]?(0|[1-9][0-9]*)$"
# So many digits always fit in a bigint.
BIGINT_DIGITS = 18
# Kinds of cells; a column is of its cells' highest kind.
WHOLE, NUMBER, TEXT = 0, 1, 2


def list_files(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Files in ``folder`` matching a glob, via Spark's own file listing."""
    try:
        return spark.read.option("pathGlobFilter", pattern).format("text").load(folder).inputFiles()
    except AnalysisException:
        return []


def read_delimited(spark: SparkSession, paths: str | list[str], sep: str = ",", multi_line: bool = False) -> DataFrame:
    """Read delimited text with a header as strings: headers normalised, missing tokens to NULL.

    Quoted fields may hold separators and doubled quotes, and line breaks if
    ``multi_line`` says so; a file is then read by one task, while otherwise a
    large one is split. Values are otherwise kept exactly (no trimming).
    """
    df = (
        spark.read.option("header", True).option("sep", sep).option("quote", '"').option("escape", '"')
        .option("multiLine", multi_line).option("inferSchema", False).option("mode", "FAILFAST")
        .csv(paths)
    )
    df = normalize_headers(df)
    # Spark reads empty fields, quoted or not, as NULL. Text that sorts before all tokens, as numbers do, needs no lookup.
    # One lookup in an array keeps the code generated for a wide table small; the JVM doesn't compile methods beyond 8,000 bytes.
    missing, first = F.array(*map(F.lit, MISSING_TOKENS)), min(MISSING_TOKENS)
    return df.select(*[F.when((F.col(c) < first) | ~F.array_contains(missing, F.col(c)), F.col(c)).alias(c) for c in df.columns])


def _kind(c: Column, keep_zeros: bool) -> Column:
    """What a cell can be read as without losing characters: ``WHOLE``, ``NUMBER`` or ``TEXT``.

    Codes such as ``10D`` and whole numbers beyond bigint are text. Most cells are settled by one pattern.
    """
    fits = (F.length(c) <= BIGINT_DIGITS) | c.try_cast("bigint").isNotNull()
    decimal = c.rlike(DECIMAL_TEXT) & ~c.rlike(PADDED_TEXT) if keep_zeros else c.rlike(DECIMAL_TEXT)
    return (F.when(c.isNull() | c.rlike(UNPADDED_TEXT if keep_zeros else INTEGER_TEXT) & fits, WHOLE)
            .when(decimal, NUMBER).otherwise(TEXT))


def infer_types(df: DataFrame, keep_zeros: bool = False) -> DataFrame:
    """Cast each text column to bigint if every non-NULL value is a whole number, double if every
    one is a number, else leave it text. Decided from all rows in one aggregate pass.

    With ``keep_zeros`` a column with zero-padded digits stays text, as a number would lose them."""
    kinds = df.agg(*[F.max(_kind(F.col(c), keep_zeros)).alias(c) for c in df.columns]).first()
    types = {WHOLE: "bigint", NUMBER: "double", TEXT: "string"}
    return df.select(*[F.col(c).cast(types.get(kind, "string")).alias(c) for c, kind in zip(df.columns, kinds, strict=True)])


def read_clickstream(spark: SparkSession, folder: str, multi_line: bool = False, keep_zeros: bool = False) -> DataFrame:
    """All clickstream files of the first pattern present, tab-separated when the name says ``tsv``."""
    for pattern in CLICKSTREAM_PATTERNS:
        files = list_files(spark, folder, pattern)
        if files:
            sep = "\t" if "tsv" in pattern else ","
            return infer_types(read_delimited(spark, files, sep, multi_line), keep_zeros)
    raise FileNotFoundError(f"no clickstream export in {folder}")


def read_export(spark: SparkSession, path: str, sep: str = ",", multi_line: bool = False,
                keep_zeros: bool = False) -> DataFrame:
    """One table from its delimited export, with inferred types."""
    return infer_types(read_delimited(spark, path, sep, multi_line), keep_zeros)


def export_reader(spark: SparkSession, export_dir: str, clickstream: str = "ad_events", multi_line: bool = False):
    """A reader of one source by name from an export folder, for ``loader.load_raw``.

    The clickstream is read from ``<export_dir>/<clickstream>/`` by file
    priority; any other table from ``<export_dir>/<name>.csv`` (or a folder
    of that name holding CSV files). A source with no export gives None.
    Zero-padded ids and codes stay text.
    """
    def read(name: str) -> DataFrame | None:
        try:
            if name == clickstream:
                return read_clickstream(spark, f"{export_dir}/{name}", multi_line, keep_zeros=True)
            for path in (f"{export_dir}/{name}.csv", f"{export_dir}/{name}/*.csv"):
                if list_files(spark, path.rsplit("/", 1)[0], path.rsplit("/", 1)[1]):
                    return read_export(spark, path, multi_line=multi_line, keep_zeros=True)
            return None
        except FileNotFoundError:
            return None
    return read
