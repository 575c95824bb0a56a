"""Table publishing and delimited export reading."""

from __future__ import annotations

import gzip
import os
import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from touchline.sources import delimited, loader
from touchline.sources.store import TableStore


def test_publish_read_and_resume(spark, scratch):
    store = TableStore(spark, scratch)
    first = store.publish(spark.range(5), "t", "fact", version="b1")
    assert first.row_count == 5 and store.read("t").count() == 5
    # Same version with reuse: nothing is written again.
    again = store.publish(spark.range(7), "t", "fact", version="b1", reuse=True)
    assert again.path == first.path and store.read("t").count() == 5
    # A newer version replaces the table for readers; the old files stay.
    store.publish(spark.range(2), "t", "fact", version="b2")
    assert store.read("t").count() == 2 and store.read("t", version="b1").count() == 5
    assert os.path.isdir(first.path)


def test_uncommitted_files_are_never_read(spark, scratch):
    store = TableStore(spark, scratch)
    store.publish(spark.range(3), "t", "fact", version="v")
    spark.range(100).write.parquet(f"{scratch}/fact/t/v-abandoned")
    assert store.read("t").count() == 3


def test_batch_parts_count_each_version_once(spark, scratch):
    store = TableStore(spark, scratch)
    for b in ("b1", "b2", "b1"):
        store.publish(spark.range(4), "parts", "fact", version=f"batch-{b}", reuse=True)
    assert store.read_parts("parts", prefix="batch-").count() == 8


def test_header_normalisation():
    assert loader.normalize_header("  Click Pos ") == "click_pos"
    assert loader.normalize_header("TIMESTAMP") == "timestamp"
    assert loader.normalize_header("a  b") == "a__b"


def test_delimited_tokens_quotes_and_types(spark, scratch):
    folder = f"{scratch}/exports"
    os.makedirs(folder)
    # Made-up rows for the test: quoted separators, a doubled quote, a line break, missing tokens.
    text = ('" Id ","Name","Score","Code"\n'
            '1,"a, b",1.5,007\n'
            '2,"say ""hi""",NA,12\n'
            '3,"two\nlines",2,null\n'
            '4,,n/a,-3\n')
    with open(f"{folder}/people.csv", "w") as fh:
        fh.write(text)
    df = delimited.read_export(spark, f"{folder}/people.csv", multi_line=True)
    assert df.columns == ["id", "name", "score", "code"]
    assert [f.dataType.simpleString() for f in df.schema] == ["bigint", "string", "double", "bigint"]
    rows = {r.id: r for r in df.collect()}
    assert rows[1].name == "a, b" and rows[2].name == 'say "hi"' and rows[3].name == "two\nlines"
    assert rows[2].score is None and rows[4].name is None and rows[4].score is None
    assert rows[1].code == 7 and rows[3].code is None


def test_clickstream_prefers_gzipped_tsv_and_reads_all_files(spark, scratch):
    folder = f"{scratch}/click"
    os.makedirs(folder)
    for i in range(2):
        with gzip.open(f"{folder}/part{i}.tsv.gz", "wt") as fh:
            fh.write(f" UID \tCost\n{i}\t0.5\n{i + 10}\t\n")
    with open(f"{folder}/ignored.csv", "w") as fh:
        fh.write("uid,cost\n99,1\n")
    df = delimited.read_clickstream(spark, folder)
    assert sorted(r.uid for r in df.collect()) == [0, 1, 10, 11]
    assert dict(df.dtypes) == {"uid": "bigint", "cost": "double"}


def test_missing_clickstream_export_is_reported(spark, scratch):
    with pytest.raises(FileNotFoundError):
        delimited.read_clickstream(spark, f"{scratch}/nothing-here")


def test_codes_and_long_ids_stay_text(spark, scratch):
    os.makedirs(f"{scratch}/exports")
    with open(f"{scratch}/exports/codes.csv", "w") as fh:
        fh.write("code,id,number\n10D,12345678901234567890,1e3\n12F,12345678901234567891,-.5\n")
    df = delimited.read_export(spark, f"{scratch}/exports/codes.csv")
    assert dict(df.dtypes) == {"code": "string", "id": "string", "number": "double"}
    assert df.select("id").distinct().count() == 2


def test_empty_partitioned_table_reads_back(spark, scratch):
    store = TableStore(spark, scratch)
    store.publish(spark.range(3).selectExpr("id % 2 AS part", "id").where("id > 5"), "none", "facts", partition_by=["part"])
    assert store.read("none").columns == ["part", "id"] and store.read("none").count() == 0


def test_jobs_commit_at_once(spark, scratch):
    store = TableStore(spark, scratch)
    with ThreadPoolExecutor(8) as pool:
        list(pool.map(lambda i: store.publish(spark.range(i), "shared", "facts", version=f"v{i}"), range(8)))
    assert sorted(rec.row_count for rec in store.committed("shared")) == list(range(8))


def test_tables_by_name_follow_a_rebuild(spark, scratch):
    store = TableStore(spark, scratch)
    for rows in (2, 5):
        store.publish(spark.range(rows).selectExpr("id", "id % 2 AS part"), "named", "marts_test", partition_by=["part"])
        assert store.register_tables() == ["marts_test.named"]
        assert spark.sql("SELECT count(DISTINCT id, part) FROM marts_test.named").first()[0] == rows


def test_landed_codes_keep_their_zeros(spark, scratch):
    folder = f"{scratch}/exports"
    os.makedirs(folder)
    with open(f"{folder}/mql_leads.csv", "w") as fh:  # made-up ids
        fh.write('mql_id,origin,size\n007,"",0\n12,email,10\n')
    rows = delimited.export_reader(spark, folder)("mql_leads").collect()
    assert [tuple(r) for r in rows] == [("007", None, 0), ("12", "email", 10)]


def test_types_of_odd_cells(spark):
    cells = {"whole": ["-5", "+7", None], "wide": ["9223372036854775807", "1", "000000000000000000001"], "beyond": ["9223372036854775808", "1", "2"],
             "padded": ["007", "1", "2"], "zero": ["0", "-0", "10"], "decimal": ["1", "0.5", "1e3"], "code": ["10D", "1", "2"], "spaced": [" 1", "1", "2"]}
    table = spark.createDataFrame(list(zip(*cells.values(), strict=True)), ", ".join(f"{name} string" for name in cells))
    common = {"whole": "bigint", "beyond": "string", "zero": "bigint", "decimal": "double", "code": "string", "spaced": "string"}
    assert dict(delimited.infer_types(table).dtypes) == {**common, "wide": "bigint", "padded": "bigint"}
    assert dict(delimited.infer_types(table, keep_zeros=True).dtypes) == {**common, "wide": "string", "padded": "string"}


def test_reading_a_wide_export_is_compiled(spark, scratch, capsys):
    # Made-up export of the clickstream's width; the JVM only interprets methods of more than 8,000 bytes.
    spark.range(3).selectExpr(*[f"id AS c{i}" for i in range(20)], "id / 2 AS cost", "id / 4 AS cpo").write.csv(
        f"{scratch}/wide", header=True, sep="\t")
    delimited.infer_types(delimited.read_delimited(spark, f"{scratch}/wide", "\t"), keep_zeros=True).explain("codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000
