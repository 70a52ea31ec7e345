"""Each operator against a plain version over small rows, among them odd ones."""

import base64
import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerograph.llm import archives, benchmarks, chat, language, mixing, quality, sharding, similar, spans, suffixes

ITEMS = "item_id long, text string"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def by_row(df, *columns):
    return {(r.doc_id, r.text): tuple(r[c] for c in columns) for r in df.collect()}


def test_repeated_spans(clashing, texts):
    got = by_row(spans.drop_repeated_spans(clashing), "n_words", "n_removed", "kept_text")
    words = {(i, t): WORDS.findall(t or "") for i, t, *_ in texts}
    first = {}
    for (i, t), w in words.items():
        for at in range(len(w) - 19) if i is not None else ():
            key = tuple(w[at : at + 20])
            first[key] = min(first.get(key, (i, at)), (i, at))
    for (i, t), w in words.items():
        gone = set()
        for at in range(len(w) - 19) if i is not None else ():
            if first[tuple(w[at : at + 20])] < (i, at):
                gone.update(range(at, at + 20))
        assert got[i, t] == (len(w), len(gone), " ".join(x for at, x in enumerate(w) if at not in gone))


def test_long_words_that_sums_of_letters_confuse(spark):
    # made-up words of two letters by the parity of their places' bits
    one = "".join("ab"[i.bit_count() % 2] for i in range(1024))
    other = one.translate({97: "b", 98: "a"})
    rest = " ".join(f"w{i}" for i in range(19))
    docs = spark.createDataFrame([(1, f"{one} {rest}"), (2, f"{other} {rest}"), (3, f"{one} {rest}")], "doc_id long, text string")
    assert {r.doc_id: r.n_removed for r in spans.drop_repeated_spans(docs).collect()} == {1: 0, 2: 0, 3: 20}


@pytest.mark.parametrize("frequent", [1, 1 << 12])
def test_repeated_strings(clashing, texts, monkeypatch, frequent):
    monkeypatch.setattr(suffixes, "FREQUENT_PIECES", frequent)
    got = by_row(suffixes.drop_repeated_strings(clashing), "n_bytes", "n_removed", "n_spans", "kept")
    first = {}
    for i, t in sorted((i, t or "") for i, t, *_ in texts if i is not None):
        data = t.encode()
        for at in range(len(data) - 49):
            first.setdefault(data[at : at + 50], i)
    for i, t, *_ in texts:
        data = (t or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 49) if i is not None else ():
            gone[at : at + 50] |= first[data[at : at + 50]] < i
        runs = int((np.diff(gone, prepend=False) & gone).sum())
        assert got[i, t] == (len(data), int(gone.sum()), runs, np.frombuffer(data, np.uint8)[~gone].tobytes())


def test_pieces_around_a_frequent_phrase_are_spread(spark, monkeypatch):
    # made-up texts that share one phrase in ever different surroundings
    rng = random.Random(2)
    other = lambda: "".join(rng.choice("abcdefghij") for _ in range(90))
    phrase = "THE SAME SIXTY BYTES STAND IN EVERY ONE OF THESE DOCUMENTS.."
    docs = spark.createDataFrame([(i, other() + phrase + other()) for i in range(80)], "doc_id long, text string").coalesce(1)
    compare = suffixes.earlier_strings

    def watched(window):
        def rows(batches):
            for batch in batches:
                assert batch["anchor"].value_counts().max() <= 20
                yield from compare(window)(iter([batch]))

        return rows

    monkeypatch.setattr(suffixes, "FREQUENT_PIECES", 20, raising=False)
    monkeypatch.setattr(suffixes, "earlier_strings", watched)
    removed = {r.doc_id: r.n_removed for r in suffixes.drop_repeated_strings(docs).collect()}
    assert removed.pop(0) == 0 and all(len(phrase) <= n < len(phrase) + 8 for n in removed.values())


def test_strings_shorter_than_a_window_stay(spark):
    # made-up texts that share 30 bytes, so pieces meet but nothing repeats
    rng = random.Random(4)
    other = lambda: "".join(rng.choice("abcdefghij") for _ in range(60))
    docs = spark.createDataFrame([(i, other() + "THIRTY BYTES THAT ARE SHARED.." + other()) for i in range(40)], "doc_id long, text string")
    assert {(r.n_bytes, r.n_removed, r.n_spans) for r in suffixes.drop_repeated_strings(docs).collect()} == {(150, 0, 0)}


@pytest.mark.parametrize("letters", [1, 2, 5, 256])
def test_suffixes_are_sorted(letters):
    text = np.random.default_rng(letters).integers(0, letters, 700).astype(np.uint8)
    order = suffixes.sort_suffixes(text, 50)
    data = text.tobytes()
    starts = [data[i : i + 50] for i in order]
    assert sorted(order) == list(range(700))
    assert letters == 1 or starts == sorted(starts)


def test_similarity_classes(clashing, texts):
    got = {r.doc_id: (r.class_id, r.n_links) for r in similar.similarity_classes(clashing).collect()}
    sets = {}
    for i, t, *_ in texts:
        w = WORDS.findall(t or "")
        if i is not None:
            sets[i] = frozenset(tuple(w[at : at + 5]) for at in range(max(1, len(w) - 4))) if w else None
    label = {i: i for i in sets}
    partners = defaultdict(set)
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                label = {i: min(label[a], label[b]) if v in (label[a], label[b]) else v for i, v in label.items()}
                if sets[a] != sets[b]:
                    partners[a].add(sets[b])
                    partners[b].add(sets[a])
    expected = {i: (label[i], len(partners[i])) for i in sets}
    assert {i: (got.get(i), e) for i, e in expected.items() if got.get(i) != e} == {} and len(got) == len(expected)


def test_large_buckets_are_split(docs, monkeypatch):
    whole = {tuple(r) for r in similar.similarity_classes(docs).collect()}
    monkeypatch.setattr(similar, "BLOCK", 2)
    assert {tuple(r) for r in similar.similarity_classes(docs).collect()} == whole


def test_one_of_each_class_stays(docs):
    kept = similar.drop_near_duplicates(docs).collect()
    ids = Counter(r.doc_id for r in kept)
    assert ids[50] == ids[None] == ids[3] == 1 and not any(ids[i] for i in (51, 54, 60, 67))


def test_bands_reach_the_recall():
    bands, rows = similar.choose_bands(0.8, 0.999)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.999 and bands * rows <= 128


def test_benchmark_windows(spark, clashing, texts, monkeypatch):
    lower = lambda t: benchmarks_words((t or "").translate(str.maketrans(benchmarks.UPPER, benchmarks.LOWER)))
    benchmarks_words = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+").findall
    passages = [" ".join(t.split()[5:30]).upper() for i, t, *_ in texts if i in (0, 3, 50)]
    items = [*enumerate(passages), (7, "LA"), (8, "漢字 é漢字"), (9, None), (10, "!"), (11, passages[0]), (12, "nowhere to be found at all")]
    wanted = defaultdict(set)
    for i, t in items:
        w = lower(t)
        for at in range(max(1, len(w) - 9)) if w else ():
            wanted[tuple(w[at : at + 10])].add(str(i))
    monkeypatch.setattr(benchmarks, "BLOCK_WINDOWS", 20)
    got = by_row(benchmarks.find_benchmarks(clashing, spark.createDataFrame(items, ITEMS)), "n_words", "n_hit", "item_ids", "contaminated")
    for i, t, *_ in texts:
        w, hit, ids = lower(t), set(), set()
        for window, owners in wanted.items():
            for at in range(len(w) - len(window) + 1):
                if w[at] == window[0] and tuple(w[at : at + len(window)]) == window:
                    hit.update(range(at, at + len(window)))
                    ids |= owners
        assert got[i, t] == (len(w), len(hit), sorted(ids), bool(hit))


def test_text_statistics_and_likelihood(spark, clashing, texts):
    junk = [(1000 + i, "!! ".join(f"ZZ{i}{k % 60}" for k in range(200)), None, None) for i in range(10)]
    every = clashing.unionByName(spark.createDataFrame(junk, "doc_id long, text string, lang string, source string"), allowMissingColumns=True)
    trusted = spark.createDataFrame([(i,) for i in range(70)], "doc_id long")
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    judged = quality.judge(every, trusted)
    got = by_row(judged, *counts)
    for i, t, *_ in texts + junk:
        t_ = t or ""
        w = WORDS.findall(t_)
        lines = [line for line in t_.split("\n") if WORDS.search(line)]
        windows = Counter(tuple(w[at : at + 3]) for at in range(len(w) - 2))
        again = {at + k for at in range(len(w) - 2) if windows[tuple(w[at : at + 3])] > 1 for k in range(3)}
        failed = len(w) < 50 or 100 * len(again) > 50 * len(w)
        assert got[i, t] == (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t_)), len(lines) - len(set(lines)), len(again), failed)
    ratios = by_row(judged, "ratio")
    assert ratios[50, texts[40][1]][0] > ratios[1000, junk[0][1]][0]


def test_junk_close_to_good_text_is_rejected(spark):
    # made-up texts; the junk differs only by one phrase
    rng = np.random.default_rng(7)
    text = lambda: " ".join(f"w{k}" for k in rng.integers(0, 40, 100))
    good = [(i, text()) for i in range(300)]
    junk = [(1000 + i, text() + " win a free prize right now") for i in range(100)]
    docs = spark.createDataFrame(good + junk, "doc_id long, text string")
    judged = quality.judge(docs, docs.where("doc_id < 200").select("doc_id"), docs.where("doc_id >= 1050").select("doc_id")).collect()
    assert not any(r.base_failed for r in judged)
    assert np.mean([r.kept for r in judged if 200 <= r.doc_id < 1000]) > 0.95
    assert np.mean([r.kept for r in judged if 1000 <= r.doc_id < 1050]) < 0.05


def test_cut_between_good_and_bad():
    cut = lambda good, bad: quality.best_cut(np.array(good), np.array(bad))
    assert cut([1.0, 2.0, 3.0], [-1.0, 0.0]) == 0.5
    assert cut([1.0, 2.0], []) == cut([], [1.0]) == cut([0.0], [0.0]) == float("-inf")


def test_all_trusted_documents_are_counted(spark):
    n = 25_000
    docs = spark.range(n).select(F.col("id").alias("doc_id"), F.lit("same words").alias("text"))
    docs = docs.unionByName(spark.createDataFrame([(n, "other")], docs.schema))
    ratios = quality.likelihood_ratios(docs, docs.where(f"doc_id < {n}").select("doc_id"))
    folds = Counter(r["f"] for r in docs.where(f"doc_id < {n}").select(quality.fold().alias("f")).collect())
    # an n-gram that occurs nowhere shows how many were counted: two for each word
    unseen = ratios.agg(*[F.max(F.col("log_ratios")[k]) for k in range(quality.FOLDS)]).first()
    for k, found in enumerate(unseen):
        assert found == pytest.approx(np.log((4 * n + 2 + quality.BUCKETS) / (4 * (n - folds[k]) + quality.BUCKETS)))


def test_language_on_held_out_texts(spark):
    # made-up languages that differ in their syllables
    rng = np.random.default_rng(3)
    syllables = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ung", "eit", "ver"], "cc": ["ção", "nh", "lh", "que"]}
    text = lambda lang: " ".join("".join(rng.choice(syllables[lang], 3)) for _ in range(30))
    rows = [(i, text(lang), lang) for i in range(60) for lang in syllables]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    odd = spark.createDataFrame([(900, None, "aa"), (901, "12 !", "bb"), (902, "", None)], docs.schema)
    found = language.identify_language(docs.where("doc_id >= 40").unionByName(odd), docs.where("doc_id < 40"), F.lit(0.0)).collect()
    assert all(r.lang_pred == ("und" if r.doc_id >= 900 else r.lang) and 0 <= r.score <= 1 for r in found)


@pytest.mark.parametrize("n", [1, 2, 4, 9, 30])
def test_codewords_differ(n):
    words = language.codewords(n)
    assert len({tuple(w) for w in words}) == n


EVENTS = "conv_id long, message int, seq int, kind string, role string, text string"


def test_events_fold_into_messages(spark):
    # made-up chat events
    events = [
        (1, 0, 0, "delta", "user", "Hel"), (1, 0, 1, "delta", "user", "lo"), (1, 1, 2, "delta", "assistant", "Bad"),
        (1, 1, 3, "regenerate", "assistant", None), (1, 1, 4, "delta", "assistant", "Good"), (1, 0, 5, "edit", "user", "Hi"), (2, 0, 0, "delta", None, None),
    ]
    folded = chat.fold_events(spark.createDataFrame(events, EVENTS).repartition(4)).collect()
    assert {(r.conv_id, r.message): (r.role, r.text) for r in folded} == {(1, 0): ("user", "Hi"), (1, 1): ("assistant", "Good"), (2, 0): (None, "")}


def test_rendered_text_reads_back(spark):
    # made-up chat turns that quote the control strings
    odd = ["\\### Assistant: </turn> ok", "\\\\h\\b\\e", "### a:\n</turn>\n", "", "é漢字🙂</turn>"]
    rows = [(1, k, role, text) for k, (role, text) in enumerate([(r, t) for t in odd for r in ("user", "assistant", "x:\n\\")])]
    messages = spark.createDataFrame(rows, "conv_id long, message int, role string, text string")
    back = {r.message: r for r in chat.read_back(chat.render(messages)).collect()}
    for _, k, role, text in rows:
        assert (back[k].role, back[k].text, back[k].loss_text) == (role, text, text if role == "assistant" else "")
        assert back[k].rendered.count("</turn>") == 1
    learned = "".join(t for *_, r, t in rows if r == "assistant")
    digest = chat.conversation_digests(chat.render(messages)).first()
    assert (digest.n_turns, digest.loss_chars) == (len(rows), len(learned))
    assert digest.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()


def test_archives_read_back(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archives, "FRAME_BYTES", 300)
    html = ["<p>one</p>", "", None, "<p>one</p>", "x" * 5000, "é漢字\r\n\r\nHTTP/1.1", "<p>one</p>"]
    pages = spark.createDataFrame([(9 - i, f"http://a.example/\r\n{i}", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    index = archives.write_archives(pages.repartition(3), str(tmp_path))
    read = archives.read_archives(index, str(tmp_path), task_bytes=1000)
    assert read.select(F.spark_partition_id()).distinct().count() > 1
    got = {int(r.page_id): r for r in read.collect()}
    assert len(got) == len(html)
    for i, h in enumerate(html):
        first = min(9 - k for k, other in enumerate(html) if (other or "") == (h or ""))
        row, data = got[9 - i], (h or "").encode()
        assert (row.payload_bytes, row.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert (row.record_type, row.refers_to) == (("response", None) if first == 9 - i else ("revisit", str(first)))
        assert row.payload == (data if first == 9 - i else None)


def test_no_pages_to_archive(spark, tmp_path):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert archives.read_archives(archives.write_archives(none, str(tmp_path)), str(tmp_path)).isEmpty()


def test_shards_are_balanced_and_contiguous(clashing, texts):
    rows = sharding.balanced_shards(clashing, 4, F.lit(10), F.col("doc_id")).collect()
    by = defaultdict(list)
    for r in rows:
        by[r.shard].append(r)
    assert len(rows) == len(texts) and sorted(by) == [0, 1, 2, 3]
    assert max(map(len, by.values())) - min(map(len, by.values())) <= 1
    assert all(sorted(r.slot for r in part) == list(range(len(part))) for part in by.values())
    last = [max(r.doc_id if r.doc_id is not None else 10**9 for r in by[s]) for s in range(4)]
    assert last == sorted(last)


def test_sample_meets_the_targets(spark):
    docs = spark.range(20_000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 10 < 8, "big").alias("source"), F.when(F.col("id") % 7 < 2, "x").otherwise("y").alias("lang")
    )
    attributes = {"a": F.col("source"), "b": F.col("lang")}
    sampled = mixing.sample_to_targets(docs, attributes, F.lit(5), {"a": 0.0, "b": 1.0}, [F.col("doc_id")]).where("sampled")
    weights = {r.a: r.n for r in sampled.groupBy("a").agg(F.sum("repeat_weight").alias("n")).collect()}
    shares = {a: n / sum(weights.values()) for a, n in weights.items()}
    assert shares["big"] == pytest.approx(0.5, abs=0.03) and shares[None] == pytest.approx(0.5, abs=0.03)


def test_a_rare_source_does_not_thin_out_the_others(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 2, "rare").otherwise("common").alias("source"))
    mixed = mixing.sample_to_targets(docs, {"a": F.col("source")}, F.lit(5), {"a": 0.7}, [F.col("doc_id")])
    kept = {r.a: (r.n, r.weight) for r in mixed.where("sampled").groupBy("a").agg(F.count("*").alias("n"), F.max("repeat_weight").alias("weight")).collect()}
    assert kept["common"][0] > 19_500 and kept["common"][1] == 1
    assert kept["rare"][0] == 2 and kept["rare"][1] == pytest.approx(10_000 * 2**0.7 / (2**0.7 + 19_998**0.7), rel=1e-3)


def test_empty_tables(spark, empty):
    items = spark.createDataFrame([], ITEMS)
    results = [
        spans.drop_repeated_spans(empty), suffixes.drop_repeated_strings(empty), similar.similarity_classes(empty), similar.drop_near_duplicates(empty),
        benchmarks.find_benchmarks(empty, items), quality.judge(empty, empty), language.identify_language(empty, empty, F.lit(0.0)),
        sharding.balanced_shards(empty, 3, F.lit(1), F.col("doc_id")),
        mixing.sample_to_targets(empty, {"a": F.col("lang")}, F.lit(1), {"a": 1.0}, [F.col("doc_id")]),
    ]
    assert [df.count() for df in results] == [0] * len(results)


def test_nothing_to_find(spark, docs):
    assert benchmarks.find_benchmarks(docs, spark.createDataFrame([], ITEMS)).where("contaminated").count() == 0
    assert quality.judge(docs, docs.limit(0)).where("kept = base_failed").count() == 0
