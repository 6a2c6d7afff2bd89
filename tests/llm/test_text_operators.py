"""The text operators against plain Python on small tables; all texts are made up for the tests."""

import base64
import collections
import hashlib
import math
import os
import random
import re
import time
import tracemalloc
import uuid

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from taskpulse.llm import (decontaminate, exact_dedup, extract, language, near_dedup, page_samples, phrases, repeats, segmentation, sharding,
                           suffixes, warc)
from taskpulse.llm.components import connected_components

SPACE = rb"[^\x20\x09-\x0D]+"


def corpus() -> list[tuple[int | None, str | None, str]]:
    """Random texts with copies, near copies, shared passages, repeats within a text, nulls and repeated rows."""
    rng = random.Random(4)
    text = lambda n: " ".join(rng.choice("alpha beta gamma delta Épsilon zeta eta theta iota kappa lambda my".split()) + str(rng.randint(0, 30)) for _ in range(n))
    passage, base = text(30), text(120)
    rows = [(k, text(rng.randint(1, 90))) for k in range(40)]
    rows += [(100 + k, base.replace(base.split()[k], "other", 1)) for k in range(12)]
    rows += [(200 + k, f"{text(20)} {passage}\n{text(15)}") for k in range(8)]
    rows += [(300, base), (301, base.replace(" ", "\t ", 3)), (302, text(5) + " a b c" * 40), (303, None), (304, ""), (305, "  \n"), (306, "word"), (307, "word")]
    rows += [(308, "same row"), (308, "same row"), (None, base), (None, None), (309, "日本語のテキスト" * 20)]
    return [(k, x, "extra") for k, x in rows]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), "doc_id long, text string, shard string").repartition(3).persist()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], "doc_id long, text string, shard string")


def test_shards_hold_every_row_once_and_are_equal_in_size(docs, none):
    rows = sharding.shuffle_into_shards(docs, 7).collect()
    assert collections.Counter((r.doc_id, r.text) for r in rows) == collections.Counter(x[:2] for x in corpus())
    slots = collections.defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.shuffle_into_shards(none, 7).count() == 0


def test_hypergeometric_draws_follow_their_distribution():
    rng, n = random.Random(1), 20_000
    found = collections.Counter(sharding.draw_hypergeometric(rng, 6, 9, 5) for _ in range(n))
    for k in range(6):
        assert abs(found[k] / n - math.comb(6, k) * math.comb(9, 5 - k) / math.comb(15, 5)) < 0.015


def test_exact_duplicates(docs, none):
    clean = lambda x: re.sub(r"[\x20\x09-\x0D]+", " ", x or "")
    groups = collections.defaultdict(list)
    for k, x, _ in corpus():
        groups[clean(x)].append(k)
    want = collections.Counter((k, min(i for i in groups[clean(x)] if i is not None), len(groups[clean(x)]), hashlib.sha256(clean(x).encode()).hexdigest())
                               for k, x, _ in corpus())
    for size in (16, exact_dedup.BLOCK_BYTES):  # with small blocks, pairs are named many times over
        named = exact_dedup.name_texts(docs, block_bytes=size).groupBy("level", "name").count().collect()
        assert sorted(r["count"] for r in named) == sorted(map(len, groups.values()))
    found = exact_dedup.find_duplicates(docs).collect()
    assert collections.Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == want
    assert sum(r.kept for r in found) == len(groups) == exact_dedup.drop_duplicates(docs).count()
    assert exact_dedup.find_duplicates(none).count() == 0


def test_near_duplicates(docs, none):
    rows, sets = corpus(), []
    for _, x, _ in rows:
        w = re.findall(SPACE, re.sub("[A-Z]", lambda m: m[0].lower(), x or "").encode())
        sets.append({tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} if w else set())
    groups = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                groups = [groups[j] if g == groups[i] else g for g in groups]
    least = {g: min((r[0] for r, h in zip(rows, groups) if h == g and r[0] is not None), default=None) for g in groups}
    want = collections.Counter((r[0], len(s), least[g]) for r, s, g in zip(rows, sets, groups))
    assert collections.Counter((r.doc_id, r.n_shingles, r.component_id) for r in near_dedup.group_near_duplicates(docs, size=4).collect()) == want
    assert near_dedup.group_near_duplicates(none).count() == 0


def test_near_duplicates_in_a_crowded_family(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_SETS", 100)
    rng = random.Random(11)
    base = [f"w{k}" for k in range(150)]
    texts = [" ".join(f"x{rng.random()}" if rng.random() < 0.028 else w for w in base) for _ in range(500)]
    sets = [{tuple(t.split()[k:k + 5]) for k in range(146)} for t in texts]
    root = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if root[a] != root[b] and 100 * (both := len(sets[a] & sets[b])) >= 80 * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((root[a], root[b]))
                root = [low if x == high else x for x in root]
    found = near_dedup.group_near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [r.component_id for r in found.orderBy("doc_id").collect()] == root


def test_shingles_of_all_texts_are_counted(spark):
    docs = spark.range(60_000).selectExpr("id AS doc_id", "concat('the same words ', id) AS text")
    counts = near_dedup._shingle_counts(docs, "text", 3)
    assert counts.sum() == 2 * 60_000 and counts.max() >= 60_000


def test_counting_shingles_takes_little_memory_besides_the_texts():
    words = [f"w{k}" for k in np.random.default_rng(3).integers(0, 100_000, 2_000_000).tolist()]
    texts = [" ".join(words[k:k + 500]) for k in range(0, len(words), 500)]
    batch = pa.record_batch([pa.array(texts)], ["text"])
    want = sum(len({tuple(words[k + i:k + i + 5]) for i in range(496)}) for k in range(0, len(words), 500))
    tracemalloc.start()
    try:
        found = sum(np.sum(part.column("n").to_numpy()) for part in near_dedup._count_shingles(5)(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found == want and peak < 40 << 20


def test_components_of_chains_stars_and_loops(spark):
    chain = [(k * 37 % 101, (k + 1) * 37 % 101) for k in range(60)]
    edges = [*chain, *((200, k) for k in range(201, 260)), (300, 301), (301, 302), (302, 300), (400, 400), (300, 301)]
    least = {x: x for e in edges for x in e}
    for _ in edges:
        for a, b in edges:
            least[a] = least[b] = min(least[a], least[b])
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == sorted((k, v) for k, v in least.items() if k != v)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_surroundings_of_a_common_line_do_not_meet_in_one_task(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(repeats, "PART_BYTES", 20_000)
    monkeypatch.setattr(repeats, "COMMON_RUNS", 100)
    line = "please read these fourteen words of notice before you go on to the rest"

    def solve(data, offsets, ids, starts, size):
        (tmp_path / f"{len(ids)}-{uuid.uuid4()}").touch()
        return phrases._locate(data, offsets, ids, starts, size)

    rng = random.Random(5)
    rows = [(k, " ".join([*(str(rng.random()) for _ in range(20)), line, *(str(rng.random()) for _ in range(20))])) for k in range(3000)]
    kind = repeats.Kind(by_word=True, size=20, seed=6, by_start=True, solve=solve)
    found = repeats.find_repeats(spark.createDataFrame(rows, "doc_id long, text string"), kind, phrases._kept_words, "kept string, n_words long, n_removed long")
    assert found.agg({"n_removed": "sum"}).first()[0] == 0
    assert 0 < max(int(x.name.split("-")[0]) for x in tmp_path.iterdir()) < 1000


@pytest.fixture(params=[repeats.COMMON_RUNS, 3, 0])  # runs are dealt out whole, some of them by window, all by window
def small_parts(monkeypatch, request):
    monkeypatch.setattr(repeats, "PART_BYTES", 4000)
    monkeypatch.setattr(repeats, "COMMON_RUNS", request.param)


def test_repeated_phrases(docs, none, small_parts):
    texts = sorted(((2**63 - 1 if k is None else k), re.findall(SPACE, (x or "").encode())) for k, x, _ in corpus())
    first, want = {}, collections.Counter()
    for k, w in texts:
        for p in range(len(w) - 19):
            first[tuple(w[p:p + 20])] = min(first.get(tuple(w[p:p + 20]), (k, p)), (k, p))
    for k, w in texts:
        gone = {p + j for p in range(len(w) - 19) if first[tuple(w[p:p + 20])] < (k, p) for j in range(20)}
        want[k, len(w), len(gone), b" ".join(x for p, x in enumerate(w) if p not in gone).decode()] += 1
    found = phrases.remove_repeated_phrases(docs).collect()
    assert collections.Counter((2**63 - 1 if r.doc_id is None else r.doc_id, r.n_words, r.n_removed, r.kept) for r in found) == want
    assert phrases.remove_repeated_phrases(none).count() == 0


def test_repeated_strings(docs, none, small_parts):
    texts = sorted(((2**63 - 1 if k is None else k), (x or "").encode()) for k, x, _ in corpus())
    first, want = {}, collections.Counter()
    for k, b in texts:
        for p in range(len(b) - 49):
            first.setdefault(b[p:p + 50], k)
    for k, b in texts:
        gone = {p + j for p in range(len(b) - 49) if first[b[p:p + 50]] < k for j in range(50)}
        want[k, len(b), len(gone), sum(p - 1 not in gone for p in gone), bytes(x for p, x in enumerate(b) if p not in gone)] += 1
    found = suffixes.remove_repeated_strings(docs).collect()
    assert collections.Counter((2**63 - 1 if r.doc_id is None else r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found) == want
    assert suffixes.remove_repeated_strings(none).count() == 0


def test_suffix_arrays_are_sorted():
    rng = np.random.default_rng(0)
    for _ in range(200):
        text = rng.integers(1, rng.integers(2, 6), rng.integers(2, 80))
        assert suffixes.suffix_array(text, 100).tolist() == sorted(range(len(text)), key=lambda k, b=bytes(text.astype(np.uint8)): b[k:])


def test_leaks_are_found_with_other_numbers_and_names_if_consistent(spark, docs, none):
    question = "A farmer called Anna sells 12 apples to her friend and keeps 12 pears for the long winter, then Anna counts all of her fruit"
    asked = spark.createDataFrame([(5, question), (6, None), (7, "too short")], "item_id long, text string")
    texts = [question, "So it begins. " + question.replace("12", "35").replace("Anna", "Berta") + " again.", question.replace("12", "35", 1), "nothing of the sort", None]
    rows = decontaminate.mark_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), asked).orderBy("doc_id").collect()
    assert [r.leaked_items for r in rows] == [[5], [5], [], [], []]
    assert decontaminate.drop_leaks(docs, asked).count() == docs.count()
    assert decontaminate.mark_leaks(none, asked).count() == 0


def test_leaks_are_found_with_other_names_at_the_start_of_sentences(spark):
    question = ("Ben has 12 red marbles in a bag. Anna has 7 more marbles than Ben. Carl has twice as many marbles as Anna. "
                "How many marbles do they have together?")
    other = question.replace("Ben", "Tom").replace("Anna", "Mia").replace("Carl", "Zoe")
    mixed = other.replace("than Tom", "than Zoe").replace("as Mia", "as Tom")
    asked = spark.createDataFrame([(5, question)], "item_id long, text string")
    rows = decontaminate.mark_leaks(spark.createDataFrame([(0, other), (1, mixed)], "doc_id long, text string"), asked).orderBy("doc_id").collect()
    assert [r.leaked_items for r in rows] == [[5], []]


def test_leaks_are_found_in_quotes_of_a_part_and_of_short_items(spark):
    passage = [f"word{chr(97 + k // 26)}{chr(97 + k % 26)}" for k in range(59)]
    asked = spark.createDataFrame([(1, " ".join(passage)), (2, "Who wrote Middlemarch?")], "item_id long, text string")
    texts = ["so " + " ".join(passage[20:48]) + " it went", "Then: who wrote Middlemarch?", "so " + " ".join(passage[20:32]) + " it went", "who wrote", "Middlemarch"]
    rows = decontaminate.mark_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), asked).orderBy("doc_id").collect()
    assert [r.leaked_items for r in rows] == [[1], [2], [], [], []]


def test_languages_of_held_out_documents(spark, sf001, none):
    rows = spark.read.parquet(f"{sf001}/documents.parquet")
    profiles = language.train_profiles(rows.where("doc_id % 2 = 0"))
    found = language.identify(rows.where("doc_id % 2 = 1"), profiles).collect()
    assert sum(r.lang == r.lang_pred for r in found) / len(found) > 0.97
    assert all(0 <= r.score <= 1 for r in found)
    identify = language.Identifier(profiles)
    assert identify(None) == identify("12 !?") == ("und", 0.0)
    assert language.identify(none, profiles).count() == 0


def test_documents_without_language_labels_are_kept(spark):
    docs = spark.createDataFrame([(1, "Some text", None), (2, "été", None), (3, "12 !", None), (4, None, None)], "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()) == [1, 2]


def test_main_text():
    model = extract.TreeModel(page_samples.labelled_pages())
    page = ("<header><h1>Site</h1></header><nav><a href=x>Home</a></nav><article><h1>T &amp; x</h1><p>Hello\n  <b>bold</b>.<p>Second<br>line"
            '<aside>Related</aside><div class="comments"><p>I liked it</p></div></article><footer>c</footer><script>var a = "<p>";</script>')
    assert model.main_text(page) == "T & x\n\nHello bold.\n\nSecond line"
    for start in ("<body>", ""):  # the end tag of a head may be left out
        assert model.main_text(f"<html><head><title>x</title><meta charset=utf-8>{start}{page}") == "T & x\n\nHello bold.\n\nSecond line"
    formula = "<math><semantics><mrow><mi>E</mi><mo>=</mo><mi>m</mi><mspace/></mrow><annotation>E=m</annotation></semantics></math>"
    assert model.main_text(page.replace("Hello", f"So {formula} holds,")) == "T & x\n\nSo E=m holds, bold.\n\nSecond line"
    assert model.main_text(None) == model.main_text("") == ""
    right = total = 0
    for html in page_samples.labelled_pages(150, seed=77):  # layouts not seen in training
        read, labels = extract.Page(html), [0]
        chances = model.marginals(read)
        for k in range(1, len(read.tags)):
            labels.append(labels[read.parents[k]] if read.labels[k] is None else int(read.labels[k] == "main"))
        right += sum((chances[node] > 0.5) == labels[node] for node, _, x in read.pieces if x.strip())
        total += sum(bool(x.strip()) for _, _, x in read.pieces)
    assert right / total > 0.95


def test_main_text_leaves_out_lists_of_comments():
    model = extract.TreeModel(page_samples.labelled_pages())
    # The page and its comments are made up for this test.
    page = ('<nav><a href="/">Home</a></nav><article class="post"><h1>The garden</h1><p>The garden lies by the river and was laid out long ago.</p>'
            "<p>It has nine kinds of roses and a small pond.</p></article>{}<footer>Copyright</footer>")
    comments = ('<ol class="comment-list"><li class="comment"><article class="comment-body"><footer class="comment-meta"><b class="fn">Ann</b> says:</footer>'
                '<div class="comment-content"><p>What a lovely garden, I was there last summer.</p></div></article></li>'
                '<li class="comment"><article class="comment-body"><p>Not for me, far too many roses.</p></article></li></ol>')
    for found in (comments, f'<div id="comments" class="comments-area"><h2 class="comments-title">Two thoughts</h2>{comments}</div>'):
        assert model.main_text(page.format(found)) == model.main_text(page.format("")) != ""


def test_deeply_nested_pages_take_linear_time():
    for opened, closed in (("<div>", "</div>"), ("<td><p>", ""), ("<ul><li>", "</li></ul>")):
        begin = time.process_time()
        assert len(extract.Page(opened * 50_000 + "x" + closed * 50_000).tags) >= 50_000
        assert time.process_time() - begin < 10  # walking up from each element takes minutes


def test_extraction_from_tables(spark):
    model = extract.TreeModel(page_samples.labelled_pages(50))
    pages = spark.createDataFrame([(1, "<p>One &amp; two</p>", "old", "a"), (2, None, None, None), (2, None, None, None), (None, "", "x", "b")],
                                  "page_id long, html string, Text string, extra string")
    found = extract.extract_main_text(pages, model)
    assert found.columns == ["page_id", "extra", "text"]
    assert sorted(found.collect(), key=str) == sorted([(1, "a", "One & two"), (2, None, ""), (2, None, ""), (None, "b", "")], key=str)
    assert extract.extract_main_text(pages.where("false"), model).count() == 0


def test_archives_give_back_all_pages(spark, tmp_path):
    rows = [(3, "http://a/ b", "<p>é</p>"), (1, None, "<p>é</p>"), (2, "http://c", None), (4, "http://d", ""), (None, "x", "<p>é</p>"), (9, "y", "z" * 9000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    manifest = warc.write_archives(pages, str(tmp_path / "out"), "2026-01-01T00:00:00Z", file_bytes=500)
    found = {r.page_id: r for r in warc.read_archives(manifest, str(tmp_path / "out")).collect()}
    first = {}
    for k, _, html in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        payload = (html or "").encode()
        again = first.setdefault(payload, k)
        assert (found[k].payload_bytes, found[k].payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (found[k].record_type, found[k].refers_to) == (("response", None) if again == k else ("revisit", again))
        assert found[k].payload is None if again != k else bytes(found[k].payload) == payload


def test_segmentations_are_drawn_without_replacement():
    vocabulary = segmentation.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    seeds = [int(x) for x in np.random.default_rng(1).integers(0, 1 << 62, 3000)]
    rows = segmentation._sample(vocabulary, pa.array(range(3000)), seeds, ["then é"] * 3000, 2).to_pylist()
    chance = {tuple(r["ids"]): math.exp(r["log_prob"]) for r in rows}
    assert all(r["decoded"] for r in rows) and len({(r["doc_id"], tuple(r["ids"])) for r in rows}) == len(rows)
    second = collections.Counter(tuple(r["ids"]) for r in rows if r["sample"] == 1)
    for ids, own in chance.items():
        assert abs(second[ids] / 3000 - sum(p * own / (1 - p) for other, p in chance.items() if other != ids)) < 0.04
    odd = [None, "", "  a  b\n", "日本語 " * 50, "x" * 3000, "\U0001f600é"]
    assert all(r["decoded"] for r in segmentation._sample(vocabulary, pa.array(range(6)), list(range(6)), odd, 3).to_pylist())


def test_short_items_must_fill_a_sentence(spark):
    items = spark.createDataFrame([(1, "the"), (2, "Who knows?")], "item_id long, text string")
    texts = [(1, "Over the hills, and the sea."), (2, "Nobody who knows him would say so."), (3, "I asked. Who knows? They left."), (4, "first line\nthe\nlast line")]
    found = decontaminate.mark_leaks(spark.createDataFrame(texts, "doc_id long, text string"), items)
    assert {r.doc_id: r.leaked_items for r in found.collect()} == {1: [], 2: [], 3: [2], 4: [1]}


def test_stages_leave_columns_of_the_same_name_alone(spark):
    rows = [(k, f"These are plain words of document number {k}, and they are English.", "en", 7.0, "mine", [3]) for k in range(6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, Score double, lang_pred string, leaked_items array<long>")
    items = spark.createDataFrame([(1, "never found")], "item_id long, text string")
    for kept in (corpus_pipeline.keep_known_languages(spark, docs, ""), decontaminate.drop_leaks(docs, items)):
        assert kept.columns == docs.columns and sorted(map(tuple, kept.collect())) == sorted(map(tuple, docs.collect()))


def test_archives_are_read_by_several_tasks(spark, tmp_path):
    pages = spark.createDataFrame([(k, f"http://a/{k}", f"<p>{k}</p>" * 200) for k in range(60)], "page_id long, url string, html string")
    manifest = warc.write_archives(pages, str(tmp_path / "out"), "2026-01-01T00:00:00Z", file_bytes=500)
    tasks = warc.read_archives(manifest, str(tmp_path / "out")).selectExpr("spark_partition_id() as task").distinct().count()
    assert manifest.count() >= tasks > 1
