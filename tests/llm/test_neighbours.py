"""Near duplicates, sketches, URL verdicts, nearest neighbours and the whole pipeline against plain computations."""

from __future__ import annotations

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from touchline.llm import neighbours, simhash, sketches, url_filter
from touchline.llm.components import connected_components

from .test_texts import ODD, documents, words


def smallest_reachable(values: list[int], distance: int) -> list[int]:
    group = list(range(len(values)))
    for i, a in enumerate(values):
        for j in range(i):
            if (a ^ values[j]).bit_count() <= distance:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_links_connect_exactly_what_is_near(spark):
    pick = random.Random(3)
    values = {0, 2**64 - 1}
    for size in (1, 2, 5, 60):  # the largest group crowds its keys
        centre = pick.getrandbits(64)
        values |= {centre ^ sum(1 << bit for bit in pick.sample(range(64), pick.randint(0, 3))) for _ in range(size)}
    values |= {2**64 - 1 ^ 1 << 63, 1 << 5 | 1 << 60, 7}
    values = sorted(values)
    rows = [(i, value - (1 << 64) if value >> 63 else value) for i, value in enumerate(values)]
    nodes = spark.createDataFrame(rows, "node long, fingerprint long")
    for distance in (0, 1, 2):
        found = dict(map(tuple, connected_components(simhash.links(nodes, distance)).collect()))
        assert [found.get(i, i) for i in range(len(values))] == smallest_reachable(values, distance)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(10, 60)] + [(100, 101), (5, 5)], "x long, y long")
    found = dict(map(tuple, connected_components(links).collect()))
    assert found == {**{i: 10 for i in range(10, 61)}, 100: 100, 101: 100}


def test_fingerprints_follow_the_definition():
    for text in [*ODD, "A b\tC d E", words(1, 300)]:
        own = (text or "").encode().lower().split()
        runs = [b" ".join(own[i:i + 3]) for i in range(max(1, len(own) - 2))] if own else []
        hashes = [xxhash.xxh64_intdigest(run, 42) for run in runs]
        expected = sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))
        assert simhash.fingerprints([text], 3)[0] == expected


def test_copies_share_a_component(spark):
    text = words(4, 400)
    rows = simhash.near_duplicates(documents(spark, [text, words(5, 400), text, None, "", text + " end"])).collect()
    groups = {row.doc_id: row.component_id for row in rows}
    assert groups[0] == groups[2] == 0 and groups[1] == 1 and groups[3] == groups[4] == 3
    unnamed = documents(spark, [text, text]).withColumn("doc_id", F.when(F.col("doc_id") == 1, 9))
    assert {(row.doc_id, row.component_id) for row in simhash.near_duplicates(unnamed).collect()} == {(None, None), (9, 9)}
    assert simhash.near_duplicates(documents(spark, [])).count() == 0


def test_edited_copies_and_their_likeness(spark):
    texts = [words(6, 300), words(7, 200), "", words(8, 3), words(9, 500), None]
    rows = {row.doc_id: row for row in sketches.compare_with_edited(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        own, other = text or "", texts[i - 1] or ""
        third = len(own) // 3
        assert rows[i].edited == own[:len(own) - third] + other[:third]
    assert rows[4].near_edited > 0.4 and rows[4].near_next == 0 and rows[2].sketch == []
    assert sketches.compare_with_edited(documents(spark, [])).count() == 0


def test_next_lower_id_across_runs(spark):
    ids = [5, -3, 10**12, 7, 7, 300_000, None]
    rows = spark.createDataFrame([(i,) for i in ids], "doc_id long").where("doc_id is not null").distinct()
    keys = rows.select(F.struct("doc_id", F.lit(0).cast("long").alias("hash")).alias("key"))
    found = {row.key.doc_id: row.next.doc_id for row in sketches._with_next(keys).collect()}
    assert found == {10**12: 300_000, 300_000: 7, 7: 5, 5: -3, -3: 10**12}


def test_url_rules_and_models(spark):
    rules = {"org/": "allow", "bad.org/": "block", "www.bad.org/ok/": "allow"}
    urls = [f"http://news{i}.org/story/{i}" for i in range(30)] + [f"http://x{i}.bad.org/casino-win/{i}" for i in range(30)]
    odd = ["HTTP://WWW.Bad.ORG/ok/1?x=/", "http://www.bad.org/no", "http://forg/", "no scheme", None, "", "://", "http://a.net/story/5", "http://a.net/casino-win/5", "http://org"]
    pages = spark.createDataFrame([(i, url, "old") for i, url in enumerate(urls + odd)], "page_id long, url string, rule string")
    rows = {row.url: row for row in url_filter.judge_urls(pages, rules).collect()}
    assert (rows[odd[0]].host, rows[odd[0]].path, rows[odd[0]].rule) == ("www.bad.org", "/ok/1", "www.bad.org/ok/")
    assert (rows[odd[1]].rule, rows[odd[1]].verdict) == ("bad.org/", "block")
    assert all(rows[url].rule is None for url in odd[2:]) and (rows[None].host, rows[None].path) == ("", "")
    assert rows[odd[7]].verdict == "allow" and rows[odd[8]].verdict == "block"
    assert url_filter.judge_urls(pages.where("false"), rules).count() == 0
    assert {row.verdict for row in url_filter.judge_urls(pages, {}).collect()} == {"allow"}


def test_nearest_neighbours_against_all_pairs(spark):
    random_rows = np.random.default_rng(1).normal(size=(1500, 16))
    random_rows[100:160] = random_rows[0]  # copies of one vector
    rows = [(i, row.tolist()) for i, row in enumerate(random_rows)]
    odd = [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [None] * 16), (None, [1.0] * 16), (3, rows[3][1])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("rank", F.lit("x"))
    found = neighbours.nearest_neighbours(table, F.col("vec_id") % 50 == 0, k=5).collect()
    unit = random_rows / np.linalg.norm(random_rows, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 1500, 50):
        own = sorted((row for row in found if row.query_id == query), key=lambda row: row.rank)
        assert [row.rank for row in own] == [1, 2, 3, 4, 5]
        assert np.allclose([row.score for row in own], unit[[row.vec_id for row in own]] @ unit[query])
        likeness = (unit @ unit[query]).round(12)
        likeness[query] = -2
        hits += len({row.vec_id for row in own} & set(np.lexsort((np.arange(1500), -likeness))[:5].tolist()))
    assert hits >= 0.95 * 5 * 30
    assert [row.vec_id for row in sorted((row for row in found if row.query_id == 150), key=lambda row: row.rank)] == [0, 100, 101, 102, 103]
    few = neighbours.nearest_neighbours(table.where("vec_id in (0, 1, 2)"), F.col("vec_id") == 0, k=5)
    assert {row.vec_id for row in few.collect()} == {1, 2}
    assert neighbours.nearest_neighbours(table.where("false"), F.col("vec_id") == 0).count() == 0


def test_neighbour_joins_do_not_broadcast(spark):
    table = spark.createDataFrame([(i, [1.0, i / 10]) for i in range(30)], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, F.col("vec_id") < 3, k=2)
    assert found.count() == 6 and len(found.collect()) == 6
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_a_search_takes_few_stages(spark):
    rows = np.random.default_rng(3).normal(size=(1500, 16))
    table = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(rows)], "vec_id long, embedding array<double>")
    context = spark.sparkContext
    context.setJobGroup("search", "one search")
    try:
        assert neighbours.nearest_neighbours(table, F.col("vec_id") % 50 == 0, k=5).count() == 150
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    jobs = context.statusTracker().getJobIdsForGroup("search")
    stages = {stage for job in jobs for stage in context.statusTracker().getJobInfo(job).stageIds}
    # plans and stages stay in the driver's memory for a while
    assert len(stages) < 300, len(stages)


def test_nearest_among_near_copies(spark):
    pick = np.random.default_rng(2)
    rows = pick.normal(size=(4000, 64))
    rows[:3000] = rows[0] + pick.normal(size=(3000, 64)) * np.repeat([0.01, 0.001], 1500)[:, None]
    table = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(rows)], "vec_id long, embedding array<double>")
    found = {}
    for row in neighbours.nearest_neighbours(table, F.col("vec_id") % 50 == 0, k=5).collect():
        found.setdefault(row.query_id, set()).add(row.vec_id)
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    for group in (range(0, 1500, 50), range(1500, 3000, 50), range(3000, 4000, 50)):
        hits = [len(found[query] & set(np.argsort(-(unit @ unit[query]))[:6].tolist()) - {query}) for query in group]
        assert sum(hits) >= 0.95 * 5 * len(hits), (group, sum(hits) / 5 / len(hits))


def test_vectors_of_another_length_leave_the_others_alone(spark):
    rows = [(i, [1.0, i / 10]) for i in range(5)] + [(9, [1.0, 0.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, F.col("vec_id").isin(0, 9), k=2).collect()
    assert sorted((row.query_id, row.rank, row.vec_id) for row in found) == [(0, 1, 1), (0, 2, 2)]


def test_pipeline_drops_bad_texts_and_copies(spark, tmp_path):
    good = [words(i, 60 + i) for i in range(60)]
    bad = [words(i, 60 + i, "###").upper() for i in range(100, 140)]
    texts = [*good, *bad, good[0], good[1] + " password=abcdef123"]
    table = documents(spark, texts).selectExpr("doc_id", "text", "'en' lang", "'s' source", "cast(length(text) as long) n_chars")
    table.write.parquet(str(tmp_path / "documents.parquet"))
    table.selectExpr("doc_id", "cast(doc_id < 60 as int) quality").where("doc_id < 100").write.parquet(str(tmp_path / "labels.parquet"))
    docs = table
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        assert docs.columns == table.columns, name
    kept = {row.doc_id: row.text for row in docs.collect()}
    assert set(range(60)) <= set(kept) and not set(kept) & set(range(60, 101))
    assert all("password" not in text for text in kept.values())
    assert {row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").collect()} == set(kept)


def test_one_id_on_different_texts(spark):
    a, b = words(21, 60), words(22, 60)
    rows = spark.createDataFrame([(3, a), (7, a), (7, b), (9, b), (None, b)], "doc_id long, text string")
    groups = {(row.doc_id, row.text): row.component_id for row in simhash.near_duplicates(rows, keep=("text",)).collect()}
    assert groups == {(3, a): 3, (7, a): 3, (7, b): 7, (9, b): 7, (None, b): None}
    kept = corpus_pipeline.keep_one_of_each(spark, rows.union(rows), "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(3, a), (7, b), (None, b), (None, b)], key=str)
    assert corpus_pipeline.keep_one_of_each(spark, rows.limit(0), "").count() == 0
