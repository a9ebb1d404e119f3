"""Corpus operators against brute force, libraries and exact round trips, on small
documents made up for the tests."""

import hashlib
import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from goldmeld.llm import exact_dedup, html_text, line_dedup, near_dedup, packing, pieces, quality, substring_dedup
from goldmeld.llm import token_counts, token_store
from goldmeld.llm import tokens
from goldmeld.llm import texts as texts_module
from goldmeld.llm.texts import small
from goldmeld.llm.tokens import tokenizer_path

WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "pu", "ra") for b in ("den", "fil", "gor", "hes", "jum", "kit", "las")]


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def texts():
    base = prose(1, 120)
    return {
        1: base,
        2: base,
        3: base.replace(" ", "\n", 3) + " ",
        4: base + " extra",
        5: prose(2, 200) + "\n" + prose(3, 60) + "\n" + prose(4, 40),
        6: prose(5, 90) + " " + prose(3, 60) + " " + prose(6, 30),
        7: None,
        8: "",
        9: " \n\t ",
        10: "one two",
        11: "One  two",
        12: "a<|endoftext|>b   c\n \n d\x1ce f é 中國 ﬁ İ ß́ ₿",
        13: "x" * 3000,
        14: prose(7, 3000),
        15: prose(3, 60) + "\n" + prose(4, 40) + "\nshort",
    }


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "s", "clash") for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, kept string").repartition(3)


def by_id(df, column):
    return {r["doc_id"]: r[column] for r in df.collect()}


def test_exact_duplicates(docs, texts):
    squeezed = {i: re.sub("[\x20\x09-\x0d]", "", t or "") for i, t in texts.items()}
    got = exact_dedup.exact_duplicates(docs, filter_bits=10).collect()
    assert len(got) == len(texts)
    for r in got:
        same = [i for i in texts if squeezed[i] == squeezed[r["doc_id"]]]
        keep = min(same, key=lambda i: (-len(texts[i] or ""), i))
        assert (r["keep_id"], r["group_size"], r["kept"]) == (keep, len(same), keep == r["doc_id"])
        assert r["text_sha256"] == hashlib.sha256(squeezed[r["doc_id"]].encode()).hexdigest()


def test_near_duplicates_equal_all_pairs(docs, texts):
    sets = {}
    for i, t in texts.items():
        w = (t or "").encode().lower().split()
        sets[i] = {tuple(w[j : j + 3]) for j in range(max(1, len(w) - 2))} if w else set()
    group = {i: i for i in texts}
    for a, b in itertools.combinations(texts, 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    assert by_id(near_dedup.near_duplicates(docs, 3, 85), "component_id") == group


def test_copies_similar_only_to_their_original_join_it(spark):
    original, draw = prose(8, 600).split(), random.Random(9)
    rows = [(0, " ".join(original))]
    for i in range(1, 601):
        copy = list(original)
        for j in draw.sample(range(0, 600, 4), 14):
            copy[j] = f"{copy[j]}{i}"
        rows.append((i, " ".join(copy)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert set(by_id(near_dedup.near_duplicates(docs, 3, 85), "component_id").values()) == {0}


def test_shared_shingles_are_counted_across_column_blocks():
    draw = np.random.default_rng(4)
    sets = [np.unique(draw.integers(0, 90, n).astype(np.uint64)) for n in (1, 20, 50, 80, 200)]
    found = near_dedup.shared_counts(sets, np.array([0, 1, 2]), np.array([2, 3, 4]), width=7)
    for i, j in itertools.product(range(3), range(2, 5)):
        assert i == j or found[i, j - 2] == len(np.intersect1d(sets[i], sets[j]))


def test_quality_measures(docs, texts):
    got = {r["doc_id"]: r for r in quality.quality_verdicts(docs, keep_text=False).collect()}
    for i, t in texts.items():
        words = re.findall("[^\x20\x09-\x0d]+", t or "")
        windows = [tuple(words[j : j + 3]) for j in range(len(words) - 2)]
        inside = {j + k for j, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)} if len(words) < 500 else None
        assert (got[i]["n_words"], got[i]["word_chars"]) == (len(words), sum(map(len, words)))
        assert inside is None or got[i]["n_repeat_words"] == len(inside)
        assert got[i]["base_failed"] or got[i]["kept"]


def test_a_small_bad_host_is_pulled_to_the_usual_rate(spark):
    rows = [("big", False)] * 95 + [("big", True)] * 5 + [("small", True)] + [("bad", True)] * 400
    rates = quality.host_rates(spark.createDataFrame(rows, "host string, failed boolean"), "host", "failed")
    rate = {r["host"]: r["host_rate"] for r in rates.collect()}
    assert rate["small"] < 0.9 < rate["bad"]


@pytest.mark.parametrize("cached_words, run_chars", [(500_000, 1 << 21), (8, 40)])
def test_encoder_equals_the_library(texts, monkeypatch, cached_words, run_chars):
    monkeypatch.setattr(tokens, "RUN_CHARS", run_chars)
    path = tokenizer_path("byte_bpe_50k.json")
    odd = [" a", "a ", " ", "a\n b", "a \nb", "a\n \nb", "a\u00a0 b", "\u0120 \u0120x", "it's 'll 12,3 b", "a\x1c b", "\n", "x"]
    column = pa.array([t or "" for t in texts.values()] + odd)
    found = list(tokens.TextEncoder(path, cached_words).encode_all(column))
    tokenizer = Tokenizer.from_file(path)
    for text, ids in zip(column.to_pylist(), found, strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_encoder_learns_words_apart_from_the_signs_around_them():
    words, signs = ["blue", "été", "stone"], [",", ".", "!!", ")", ".\n"]
    text = "".join(f" ({word}{sign}x" for word in words for sign in signs)
    encoder = tokens.TextEncoder(tokenizer_path("byte_bpe_50k.json"))
    (ids,) = encoder.encode_all(pa.array([text]))
    assert np.frombuffer(ids, "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert set(encoder.known) == {" (", "\n", "x", *words, *signs[:4]}


def test_unused_memory_is_given_back_after_the_last_batch(monkeypatch):
    calls = []
    monkeypatch.setattr(texts_module, "release_memory", lambda: calls.append(1))
    batches = small([pa.RecordBatch.from_pydict({"n": [1, 2, 3]})], rows=2)
    assert [(b.num_rows, len(calls)) for b in batches] == [(2, 0), (1, 0)] and calls == [1]


def test_packing_is_gapless_and_near_its_bound(docs, texts):
    rows = packing.pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), capacity=256).collect()
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    joined = {i: b"" for i in texts}
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["piece"])):
        assert r["start"] == len(joined[r["doc_id"]]) // 4
        joined[r["doc_id"]] += bytes(r["ids"])
    for i, t in texts.items():
        ids = tokenizer.encode(t or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(joined[i], "<u4").tolist() == ids
    for _, group in itertools.groupby(sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])), lambda r: r["sequence_id"]):
        end = 0
        for r in group:
            assert r["offset"] == end
            end += r["length"]
        assert end <= 256
    bound = packing.lower_bound(np.array([r["length"] for r in rows]), 256)
    assert len({r["sequence_id"] for r in rows}) <= bound + 1


def test_lower_bound_never_exceeds_a_packing():
    draw = np.random.default_rng(5)
    for _ in range(60):
        lengths = draw.integers(1, 33, draw.integers(1, 40))
        assert packing.lower_bound(lengths, 32) <= len(packing.best_fit_decreasing(lengths, 32)[2])
    assert packing.lower_bound(np.array([17, 17, 17]), 32) == 3


def test_token_store_round_trip(spark, docs, texts, tmp_path):
    path = str(tmp_path / "store")
    token_store.write_token_store(docs, path, tokenizer_path("byte_bpe_50k.json"))
    tokenizer, start = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json")), 0
    for r in token_store.read_token_store(spark, path).orderBy("doc_id").collect():
        ids = tokenizer.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids + [0]
        assert (r["start"], np.frombuffer(bytes(r["ids"]), "<u4").tolist()) == (start, ids)
        start += len(ids)
    assert set(by_id(token_store.read_token_store(spark, path, [4, 10, 99]), "start")) == {4, 10}


def test_token_counts_equal_the_library(docs, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    want = {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) for i, t in texts.items()}
    assert by_id(token_counts.token_counts(docs, tokenizer_path("word_bpe_49k.json"), table_size=20), "n_tokens") == want


def test_pieces_equal_the_library_and_decode(docs, texts):
    path = tokenizer_path("piece_bpe_32k.model")
    model = pieces.load_model(path)
    got = pieces.decode_pieces(pieces.encode_pieces(docs, path, table_size=10), path).collect()
    assert len(got) == len(texts)
    for r in got:
        text = texts[r["doc_id"]] or ""
        assert np.frombuffer(bytes(r["ids"]), "<u4").tolist() == model.encode(text)
        assert r["text"] == text


def test_repeated_lines_go_and_single_short_ones_stay(docs, texts):
    got = by_id(line_dedup.delete_repeated_lines(docs.drop("kept")), "text")
    assert got[15] == "short" and got[5] == texts[5] and got[7] is None
    assert got[2] == "" and got[1] == texts[1]


def test_later_windows_equal_brute_force(spark):
    draw = random.Random(3)
    lines = {i: [draw.choice("abc") for _ in range(draw.randint(0, 9))] for i in range(12)}
    rows = spark.createDataFrame([(i, "\n".join(x)) for i, x in lines.items()], "doc_id long, text string")
    found = line_dedup.later_windows(line_dedup.numbered_lines(rows, "doc_id", "text")).collect()
    want, first = set(), {}
    for height in (1, 2, 4, 8):
        for i, x in lines.items():
            for j in range(len(x) - height + 1):
                if first.setdefault(tuple(x[j : j + height]), (i, j)) != (i, j):
                    want.add((i, j, height))
    assert {(r["doc_id"], r["line"], r["height"]) for r in found} == want


def test_short_lines_known_from_different_documents_stay(spark):
    rows = [(1, "so it is\nfirst"), (2, "second\nwe will see"), (3, "so it is\nwe will see"), (4, "x\nso it is\nwe will see")]
    got = by_id(line_dedup.delete_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")), "text")
    assert got == {**dict(rows), 4: "x"}


@pytest.mark.parametrize("min_words", [1, 5, 7])
def test_deleted_lines_equal_brute_force(spark, min_words):
    draw = random.Random(6)
    lines = {i: [draw.choice(["a", "b", "c c", "d d d"]) for _ in range(draw.randint(1, 12))] for i in range(14)}
    rows = spark.createDataFrame([(i, "\n".join(x)) for i, x in lines.items()], "doc_id long, text string")
    want, seen = {}, {}
    for i, x in lines.items():
        gone = set()
        for start, stop in itertools.combinations(range(len(x) + 1), 2):
            earlier = seen.setdefault(tuple(x[start:stop]), (i, start)) != (i, start)
            if earlier and len(" ".join(x[start:stop]).split()) >= min_words:
                gone.update(range(start, stop))
        want[i] = "\n".join(line for j, line in enumerate(x) if j not in gone)
    assert by_id(line_dedup.delete_repeated_lines(rows, min_words), "text") == want


def test_repeated_passage_goes_wherever_it_stands(docs, texts):
    got = {r["doc_id"]: r for r in substring_dedup.delete_repeated_passages(docs.drop("kept")).collect()}
    assert 40 <= got[6]["removed_words"] <= 60
    assert got[2]["text"] == "" and got[7]["text"] is None
    assert got[5]["text"] == texts[5] and got[14]["text"] == texts[14]


def test_deleted_passages_stood_together_in_one_earlier_document(spark):
    draw = random.Random(12)
    words = {i: [draw.choice("abcd") for _ in range(draw.randint(0, 25))] for i in range(12)}
    rows = spark.createDataFrame([(i, " ".join(x)) for i, x in words.items()], "doc_id long, text string")
    want, seen = {}, set()
    for i, x in words.items():
        spans = [(a, b) for a, b in itertools.combinations(range(len(x) + 1), 2) if b - a >= 4]
        gone = {j for a, b in spans if tuple(x[a:b]) in seen for j in range(a, b)}
        seen |= {tuple(x[a:b]) for a, b in spans}
        want[i] = [word for j, word in enumerate(x) if j not in gone]
    got = by_id(substring_dedup.delete_repeated_passages(rows, min_words=4, chunk_words=1), "text")
    assert {i: text.split() for i, text in got.items()} == want


def test_page_text_without_furniture_and_template(spark):
    notice = "<div><p>Call our shop today</p></div>"
    page = "<html><body><nav>Home</nav>%s<div><h1>T%d</h1><p>A%d &amp; b<b>c</b>\n d<p>last %d</div><div class='comments'>x</div>"
    rows = [(i, f"http://Host.example/{i}", page % (notice, i, i, i)) for i in range(12)]
    rows += [(90, None, None), (91, "bad", ""), (92, "http://other.example/", page % (notice, 1, 1, 1))]
    got = {r["page_id"]: r["text"] for r in html_text.main_texts(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3] == "T3 A3 & bc d last 3" and got[90] == got[91] == ""
    assert got[92] == "Call our shop today T1 A1 & bc d last 1"


def test_teasers_marked_as_articles_do_not_replace_the_main_text():
    page = "<body><div><p>%s</p></div><article>%s</article></body>"
    long, short = prose(10, 50), prose(11, 5)
    assert html_text.PageReader().read(page % (long, short))[0] == [long, short]
    assert html_text.PageReader().read(page % (short, long))[0] == [long]


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    path = tokenizer_path("byte_bpe_50k.json")
    for result in (
        exact_dedup.exact_duplicates(none),
        near_dedup.near_duplicates(none),
        quality.quality_verdicts(none),
        packing.pack_documents(none, path),
        token_counts.token_counts(none, tokenizer_path("word_bpe_49k.json")),
        pieces.encode_pieces(none, tokenizer_path("piece_bpe_32k.model")),
        line_dedup.delete_repeated_lines(none),
        substring_dedup.delete_repeated_passages(none),
        html_text.main_texts(none.select(F.col("doc_id").alias("page_id"), F.col("text").alias("url"), F.col("text").alias("html"))),
    ):
        assert result.count() == 0


def test_corpus_words_are_written_before_the_lattice_reads_them_twice(docs, monkeypatch):
    files = []

    def lattice(words, *_):
        files.extend(words.inputFiles())
        raise InterruptedError

    monkeypatch.setattr(pieces, "encoded_words", lattice)
    with pytest.raises(InterruptedError):
        pieces.encode_pieces(docs, tokenizer_path("piece_bpe_32k.model"))
    assert files
