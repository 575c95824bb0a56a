"""Quality, secrets, HTML text, packing, token files and the piece codec on small rows made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from touchline.llm import html_text, packing, pieces, quality, secrets, token_files
from touchline.llm.tokens import WordwiseEncoder

DOCUMENTS = "doc_id long, text string, ids string, length int"

#: Odd texts: null, empty, only white space, repeated, very long without a space, several scripts.
ODD = [None, "", " ", "\n\n \t", "a", "a", "x" * 50_000, "don't  stop,\n\nnow. ", "日本語 テキスト 🎉", "a  b \nc", "\0mark", "1,. 2,", "<|endoftext|>"]


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark, texts):
    """Texts with columns whose names clash with those of results."""
    return spark.createDataFrame([(i, text, "own", 7) for i, text in enumerate(texts)], DOCUMENTS)


def words(seed: int, count: int, marks: str = "") -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("aeinorst", k=pick.randint(2, 8))) + marks for _ in range(count))


def test_wordwise_ids_equal_the_whole_texts():
    encoder = WordwiseEncoder(vocabulary("byte_bpe_50k.json"), cached_words=50)
    texts = [text or "" for text in ODD] + [words(i, 40, mark) for i, mark in enumerate(["", ",", ".", "\n", "!", " "] * 5)]
    expected = [encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    for _ in range(2):
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == expected


def test_frequent_words_are_encoded_once():
    encoder = WordwiseEncoder(vocabulary("byte_bpe_50k.json"), cached_words=400)
    frequent = [words(1, 50), "two\n\nparagraphs"]
    expected = [encoder.encode(frequent) for _ in range(3)][-1]
    for seed in range(2, 20):
        encoder.encode([words(seed, 100)])
    encoder.tokenizer = None  # words that are kept need none
    assert encoder.encode(frequent) == expected


def test_pieces_cover_each_document_without_padding(spark):
    tokenizer = vocabulary("byte_bpe_50k.json")
    texts = [*ODD, words(1, 3000)]
    rows = packing.pack(documents(spark, texts), tokenizer, longest=64).orderBy("doc_id", "start").collect()
    assert len({row.sequence_id for row in rows}) == len(rows)
    for i, text in enumerate(texts):
        own = [row for row in rows if row.doc_id == i]
        ids = np.frombuffer(b"".join(row.ids for row in own), "<u4").tolist()
        assert ids == [*WordwiseEncoder(tokenizer).tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert all(row.length & (row.length - 1) == 0 and row.length <= 64 and row.doc_tokens == len(ids) for row in own)
        assert [row.start for row in own] == [sum(row.length for row in own[:k]) for k in range(len(own))]
    assert packing.pack(documents(spark, []), tokenizer).count() == 0
    with pytest.raises(ValueError, match="power of two"):
        packing.pack(documents(spark, []), tokenizer, longest=1000)


@pytest.mark.parametrize("ids", [[], [5], [7] * 3000, [0, 2**32 - 1] * 700, list(range(5000)), [1] * 1000 + [2**31] * 24])
def test_blocks_return_their_ids(ids):
    ids, at, back = np.array(ids, np.uint32), 0, []
    for k, block in enumerate(token_files.pack_blocks(ids)):
        back += token_files.unpack_block(b"_" + block, 1, min(token_files.BLOCK, len(ids) - k * token_files.BLOCK)).tolist()
        at += len(block)
    assert back == ids.tolist()
    assert len(ids) < 3000 or at < 2.5 * len(ids)


def test_token_files_hold_documents_in_id_order(spark, tmp_path):
    texts = [*ODD, words(2, 5000), words(3, 10)]
    table = documents(spark, texts).select(F.when(F.col("doc_id") != 3, 100 - F.col("doc_id")).alias("doc_id"), "text").repartition(5)
    tokenizer = vocabulary("byte_bpe_50k.json")
    token_files.write_token_files(table, tokenizer, str(tmp_path / "ids"))
    rows = token_files.read_token_files(spark, str(tmp_path / "ids")).orderBy("start").collect()
    assert [row.doc_id for row in rows] == [None, *sorted(100 - i for i in range(len(texts)) if i != 3)]
    encode, start = WordwiseEncoder(tokenizer).encode, 0
    for row in rows:
        text = texts[3 if row.doc_id is None else 100 - row.doc_id]
        assert row.start == start and row.ids == encode([text or ""])[0] + bytes(4)
        start += len(row.ids) // 4
    token_files.write_token_files(documents(spark, []), tokenizer, str(tmp_path / "none"))
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_piece_search_finds_the_best_segmentation(spark):
    codec = pieces.PieceCodec(vocabulary("piece_bpe_32k.model"))
    for text in [words(i, 2) for i in range(20)] + ["the heron", "é🎉x"]:
        text = pieces.SPACE + text.replace(" ", pieces.SPACE)
        best = [0.0] + [-np.inf] * len(text)  # over all starts, without a window
        for end in range(1, len(text) + 1):
            for start in range(end):
                found = codec.scored.get(text[start:end], (codec.unknown_score if end - start == 1 else -np.inf, 0))
                best[end] = max(best[end], best[start] + found[0])
        ids = list(codec.search(text))
        score = sum(codec.scored[piece][0] for piece in (codec.pieces[i].decode().replace(" ", pieces.SPACE) for i in ids if i not in codec.bytes.values()))
        unknown = sum(char not in codec.scored for char in text)
        assert score + unknown * codec.unknown_score == pytest.approx(best[-1])
    long = words(5, 400).replace(" ", "")
    assert codec.decode(list(codec.search(long))) == codec.decode(np.frombuffer(codec.encode(long), "<u4").tolist()) == long
    model = vocabulary("piece_bpe_32k.model")
    coded = documents(spark, ODD).select("text", pieces.decode(pieces.encode("text", model), model).alias("back")).collect()
    assert all(row.back == (row.text or "") for row in coded)


def test_quality_scores_unseen_texts(spark):
    good, bad = [words(i, 5 + i % 90) for i in range(200)], [words(i, 5 + i % 90, "###").upper() for i in range(80)]
    table = documents(spark, [*good, *bad, *ODD]).withColumn("label", F.when(F.col("doc_id") < 200, 1).when(F.col("doc_id") < 280, 0))
    table = table.withColumn("statistics", quality.statistics_of("text"))
    model = quality.fit(table.where("doc_id % 2 = 0"), "statistics", "label")
    rows = table.select("label", quality.score_of(model, "statistics").alias("score")).collect()
    assert not table.where(quality.score_texts(model, "text") != quality.score_of(model, "statistics")).count()
    assert all(0 <= row.score <= 1 for row in rows)
    assert np.mean([(row.score >= 0.3) == row.label for row in rows if row.label is not None]) > 0.98
    untrained = quality.fit(table.where("false"), "statistics", "label")
    assert table.select(quality.score_of(untrained, "statistics").alias("s")).agg(F.min("s"), F.max("s")).first()[:] == (0.5, 0.5)


def test_labels_count_only_where_they_agree(spark):
    labels = spark.createDataFrame([(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (None, 1), (4, 0)], "doc_id long, quality int")
    assert sorted(map(tuple, quality.agreed_labels(labels, "doc_id", "quality").collect())) == [(1, 1), (4, 0)]


#: Credentials made up for the test.
RANDOM_KEY = "q7Zp2Kx9Lm4Tv8Rb3Nw6Yc1D"
LETTERS_KEY, ONE_DIGIT_KEY = "kJhGvDsXqWeRtYuIoPzBcVfN", "kJhGvDsXqWe7tYuIoPzBcVfN"
ACCESS_SECRET = "wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY"


@pytest.mark.parametrize(("text", "expected"), [
    ("password=abcdef", [(0, 15, "assign")]),
    ("API_KEY : 'x1y2z3' token=abc", [(0, 17, "assign")]),
    ("secret= token: abcdefgh", []),
    ("é AKIA" + "A" * 16, [(2, 22, "access")]),
    ("AKIA" + "A" * 15, []),
    ("0" * 24, [(0, 24, "hex")]),
    ("token=" + "0a" * 12, [(0, 30, "assign"), (6, 30, "hex")]),
    (f"key {RANDOM_KEY} end", [(4, 28, "random")]),
    (f"key {LETTERS_KEY} end", [(4, 28, "random")]),
    (f"key {ONE_DIGIT_KEY} end", [(4, 28, "random")]),
    (f"{ACCESS_SECRET}.", [(0, 40, "random")]),
    (f"AWS_SECRET_ACCESS_KEY={ACCESS_SECRET}", [(0, 62, "random")]),
    (f"20240131-{RANDOM_KEY}", [(0, 33, "random")]),
    (f"sha256: {RANDOM_KEY}", []),
    ("at 2024-01-31T10-30-00Z in home/user/documents/projects/report, docs/getting-started/installation-guide", []),
    ("Donaudampfschifffahrtsgesellschaft, anticonstitutionnellement, getElementsByClassNameAndTagName " + "-" * 40, []),
    ("123E4567-E89B-12D3-A456-426614174000", []),
    ("a perfectly-ordinary-long-compound-word of 2024", []),
    (None, []), ("", []),
])
def test_secrets(text, expected):
    assert secrets.find_secrets(text, vocabulary("byte_bpe_50k.tiktoken")) == expected


def test_time_grows_with_the_number_of_secrets():
    ranks = vocabulary("byte_bpe_50k.tiktoken")
    text = " ".join(f"token={RANDOM_KEY}{i}" if i % 2 else f"{LETTERS_KEY}{i}" for i in range(30_000))
    found = secrets.find_secrets(text, ranks)
    assert [kind for _, _, kind in found] == ["random", "assign"] * 15_000


def test_masking_keeps_the_rest(spark):
    ranks = vocabulary("byte_bpe_50k.tiktoken")
    rows = documents(spark, ["é token=" + "0a" * 12 + " z", "plain", None]).select(secrets.mask_secrets("text", ranks), secrets.secrets_in("text", ranks)).collect()
    assert [row[0] for row in rows] == ["é [secret] z", "plain", None]
    assert rows[0][1] == ["assign:2:32", "hex:8:32"]


LONG = "This paragraph has quite enough words in it to make the sum of text surge over any bound."


@pytest.mark.parametrize(("html", "expected"), [
    (f"<nav>Menu</nav><article><h1>T</h1><p>{LONG}<p>Short<br>end &amp; x</article><footer>f</footer>", f"T {LONG} Short end & x"),
    (f"<div class='cookie-notice'>We use cookies</div><h1>T</h1><p>{LONG}</p><p>End.</p><div>Imprint</div>", f"T {LONG} End."),
    (f"<main><p>{LONG}</p><section id=comments><p>{LONG}</p></section></main>", LONG),
    (f"<script>var a = '<p>no</p>'</script><form><p>{LONG}</form><p>a <b>b</b>\n c</p>", "a b c"),
    (f"<main><div class=post><h1>T</h1><p>{LONG}</p><p>End</p></div><div class=cards><article>Teaser</article><article>Two.</article></div></main>", f"T {LONG} End"),
    (f"<div><p>{LONG}</p><p>End.</p></div><article>Teaser.</article>", f"{LONG} End."),
    (f"<p>{LONG}</p><article><h1>T</h1><p>{LONG}</p><p>{LONG}</p><p>End</p></article><p>Imprint.</p>", f"T {LONG} {LONG} End"),
    ("<div class=ad>never closed <p>kept", "never closed kept"),
    (f"<nav>Menu</nav><form id=page><h1>T</h1><p>{LONG}</p></form><footer>f</footer>", f"T {LONG}"),
    *((f"<div class=menu>M</div><div class='{name}'><h1>T</h1><p>{LONG}</p></div>", f"T {LONG}")
      for name in ("post comments-open", "social-science", "notice-board", "alert-news")),
    (f"<div class=post><h1>Soup</h1><p>By Ann</p><p>Share</p><p>Print</p><p>{LONG}</p><ul><li>Flour<li>Milk<li>Eggs<li>Salt</ul></div><div>Imprint</div>",
     f"Soup By Ann Share Print {LONG} Flour Milk Eggs Salt"),
    (f"<div class=menu>Home<p>About<div><h1>T</h1><p>{LONG}</p></div><div class=sidebar>One</div><div class=sidebar>Two</div>", f"T {LONG}"),
    (f"<div><div class=menu>Home<p>About<div><h1>T</h1><p>{LONG}</p></div><div class=sidebar>One</div></div>", f"T {LONG}"),
    (f"<div><p>{LONG}</p></div><div class=comments><div class=comment><p>{LONG}</p><p>{LONG}</p></div></div>", LONG),
    ("<div>" * 3000 + "</p>" * 3000 + f"<p>{LONG * 500}</p>", LONG * 500),
    ("1 < 2", "1 < 2"), ("<p></p>", ""), ("", ""), (None, ""), ("<!-- open", ""),
])
def test_main_text(html, expected):
    assert html_text.main_text(html) == expected


def test_text_column_of_pages_with_clashing_names(spark):
    pages = spark.createDataFrame([(1, f"<p>{LONG}</p>", "own"), (2, None, "own")], "page_id int, html string, text string")
    assert [tuple(row) for row in pages.withColumn("text", html_text.extract_text("html")).orderBy("page_id").select("page_id", "text").collect()] == [(1, LONG), (2, "")]
