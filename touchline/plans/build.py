"""The warehouse build: raw sources to dimensions, facts and marts.

Staging stays lazy (never written). Dimensions and facts are written first;
the marts then read the *written* facts, so the clickstream is cleaned and
filtered once no matter how many marts read the touchpoints, and the
comparison stacks the written attribution marts. Tables that don't read each
other are written at the same time. Each table is published through a ``TableStore``: it becomes visible only when complete,
and a build run again under the same ``build_id`` skips tables that build
already committed, so a stopped build resumes without writing a table twice.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline import schemas
from touchline.operators import attribution as at
from touchline.operators import quality, roi, staging, star
from touchline.sources.delimited import export_reader
from touchline.sources.loader import load_raw
from touchline.sources.store import Published, TableStore, new_version, read_table
from touchline.sources.tables import LandedSources, Sources

DIMENSION, FACT, MART = "dimension", "fact", "mart"

# Every table the build writes, in dependency order, with its layer.
TABLES: list[tuple[str, str]] = [
    ("dim_date", DIMENSION),
    ("dim_channel", DIMENSION),
    ("fact_touchpoints", FACT),
    ("fact_conversions", FACT),
    ("fact_orders", FACT),
    ("fact_leads", FACT),
    ("attribution_last_click", MART),
    ("attribution_first_click", MART),
    ("attribution_linear", MART),
    ("attribution_time_decay", MART),
    ("attribution_position_based", MART),
    ("attribution_comparison", MART),
    ("campaign_cpa", MART),
    ("channel_funnel", MART),
    ("channel_value", MART),
]

# The reports that the comparison stacks.
MODELS = ["attribution_last_click", "attribution_first_click", "attribution_linear", "attribution_time_decay",
          "attribution_position_based"]
# The tables in steps: a table reads only tables of earlier steps, so those of one step are written at once.
STEPS: list[list[str]] = [
    ["fact_touchpoints", "fact_orders", "fact_leads", "dim_channel", "dim_date"],
    [*MODELS, "campaign_cpa", "fact_conversions", "channel_value", "channel_funnel"],
    ["attribution_comparison"],
]
# Tables of a step written at the same time.
AT_ONCE = 4

# Tables written in folders by a column, so readers filtering on it prune the rest: every
# attribution mart reads only converting touchpoints.
PARTITIONS = {"fact_touchpoints": ["is_conversion_journey"]}


def _staged(src: Sources) -> Callable[[str], DataFrame]:
    """Each staged table by name; a source is read when a table that needs it is asked for."""
    def stage(name: str) -> DataFrame:
        cleaning = staging.CLEANINGS[name]
        return cleaning.apply(src[cleaning.source])

    return stage


def _producers(spark: SparkSession, staged: Callable[[str], DataFrame], table, summary=None):
    """How each table is computed from staged data and the (possibly written) upstream tables.

    ``summary`` gives the attribution marts one shared click summary; without
    it each mart aggregates the touchpoints itself.
    """
    if summary is not None:
        return {**_producers(spark, staged, table), **{
            "attribution_last_click": lambda: at.last_click(summary()),
            "attribution_first_click": lambda: at.first_click(summary()),
            "attribution_linear": lambda: at.linear(summary()),
            "attribution_time_decay": lambda: at.time_decay(summary()),
            "attribution_position_based": lambda: at.position_based(summary()),
            "attribution_comparison": lambda: at.stack_reports([table(name) for name in MODELS]),
        }}
    return {
        "dim_date": lambda: star.dim_date(spark),
        "dim_channel": lambda: star.dim_channel(staged("stage_leads")),
        "fact_touchpoints": lambda: star.fact_touchpoints(staged("stage_events")),
        "fact_conversions": lambda: star.fact_conversions(table("fact_touchpoints")),
        "fact_orders": lambda: star.fact_orders(staged("stage_orders"), staged("stage_payments"), staged("stage_items")),
        "fact_leads": lambda: star.fact_leads(staged("stage_leads"), staged("stage_deals")),
        "attribution_last_click": lambda: at.attribution_last_click(table("fact_touchpoints")),
        "attribution_first_click": lambda: at.attribution_first_click(table("fact_touchpoints")),
        "attribution_linear": lambda: at.attribution_linear(table("fact_touchpoints")),
        "attribution_time_decay": lambda: at.attribution_time_decay(table("fact_touchpoints")),
        "attribution_position_based": lambda: at.attribution_position_based(table("fact_touchpoints")),
        "attribution_comparison": lambda: at.attribution_comparison(table("fact_touchpoints")),
        "campaign_cpa": lambda: roi.campaign_cpa(table("fact_touchpoints")),
        "channel_funnel": lambda: roi.channel_funnel(table("fact_leads"), table("dim_channel")),
        "channel_value": lambda: roi.channel_value(table("fact_leads"), table("fact_orders"), table("dim_channel")),
    }


def build_tables(spark: SparkSession, src: Sources, materialize: bool = True) -> dict[str, DataFrame]:
    """Every build table as a DataFrame without writing any table (for checks and previews).

    With ``materialize`` the touchpoints and the click summary, read by
    eight of the tables, are checkpointed once instead of being recomputed
    from the raw clickstream by each of them.
    """
    cache: dict[str, DataFrame] = {}
    staged = _staged(src)

    def table(name: str) -> DataFrame:
        if name not in cache:
            df = producers[name]()
            cache[name] = df.checkpoint() if materialize and name == "fact_touchpoints" else df
        return cache[name]

    def summary() -> DataFrame:
        if "_summary" not in cache:
            cache["_summary"] = at.click_summary(table("fact_touchpoints")).checkpoint()
        return cache["_summary"]

    producers = _producers(spark, staged, table, summary if materialize else None)
    return {name: table(name) for name, _ in TABLES}


@dataclass
class BuildResult:
    build_id: str
    published: dict[str, Published]
    report: DataFrame
    quality: DataFrame | None


def build_warehouse(spark: SparkSession, source: str | Sources, store: TableStore, build_id: str | None = None,
                    tables: list[str] | None = None, check_quality: bool = True) -> BuildResult:
    """Write the dimensions, facts and marts, then evaluate the key assertions on what was written.

    ``source`` is a folder of raw tables, or sources that were loaded before.
    ``build_id`` names this build's table versions; running again with the
    same id resumes it. ``tables`` limits the run to a dependency-closed
    prefix-free subset (upstream tables must be selected or already
    committed under ``build_id``). If a table fails, those being written
    beside it are still finished, so a resumed build keeps them.
    """
    resume = build_id is not None
    build_id = build_id or new_version()
    staged = _staged(source if isinstance(source, Sources) else Sources(spark, source))
    published: dict[str, Published] = {}

    def table(name: str) -> DataFrame:
        rec = published.get(name) or store.latest(name, build_id)
        if rec is None:
            raise RuntimeError(f"{name} must be built before the tables that read it")
        return read_table(spark, rec)

    shared: dict[str, DataFrame] = {}

    def summary() -> DataFrame:
        # Materialised once in the checkpoint folder; the five attribution marts all read it.
        if "clicks" not in shared:
            shared["clicks"] = at.click_summary(table("fact_touchpoints")).checkpoint()
        return shared["clicks"]

    producers = _producers(spark, staged, table, summary)
    wanted = [name for name, _ in TABLES if tables is None or name in tables]
    layers = dict(TABLES)
    with ThreadPoolExecutor(AT_ONCE) as pool:
        committed = pool.map(inheritable_thread_target(lambda name: store.latest(name, build_id)), wanted if resume else [])
        done = {record.table_name: record for record in committed if record}
        for step in STEPS:
            writing = {}
            for name in step:
                if name in wanted and name in done:
                    published[name] = done[name]
                elif name in wanted:
                    writing[name] = pool.submit(inheritable_thread_target(store.publish), producers[name](), name, layers[name],
                                                version=build_id, partition_by=PARTITIONS.get(name))
            published.update({name: task.result() for name, task in writing.items()})

    report = spark.createDataFrame(
        [(name, layers[name], published[name].row_count) for name in wanted],
        "table_name string, layer string, row_count bigint",
    )
    checks = None
    if check_quality and tables is None:
        checks = quality.quality_report({name: table(name) for name in published})
        checks = read_table(spark, store.publish(checks, "quality_report", "quality", version=build_id, reuse=resume))
    return BuildResult(build_id, published, report, checks)


def load_and_build(spark: SparkSession, exports: str, store: TableStore, multi_line: bool = False) -> DataFrame:
    """Land delimited text exports as raw tables, build from those, and check what was written.

    Returns each built table's rows, key assertions and failed assertions.
    """
    load_raw(spark, exports, schemas.ALL_SOURCES, store, reader=export_reader(spark, exports, multi_line=multi_line))
    result = build_warehouse(spark, LandedSources(store), store)
    checks = result.quality.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("assertions"), F.count_if(~F.col("passed")).alias("failed_assertions"))
    none = F.lit(0).cast("bigint")
    return result.report.join(checks, "table_name", "left").select(
        "table_name", "layer", "row_count", F.coalesce("assertions", none).alias("assertions"),
        F.coalesce("failed_assertions", none).alias("failed_assertions"))
