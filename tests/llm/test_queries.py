"""The text queries on whole tables, against plain Python; all texts are made up for the tests."""

import base64
import collections
import hashlib
import math
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from taskpulse.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
QUESTION = "A farmer called Anna sells 12 apples to her friend and keeps 12 pears for the long winter, then Anna counts all of her fruit"
VOCABULARY = {"en": "the house stands near that river where children with brown shoes often played when summer evenings were warm and bright".split(),
              "de": "das haus steht nahe dem fluss wo kinder mit braunen schuhen oft spielten wenn sommerabende warm und hell waren".split()}


def documents() -> list[tuple]:
    """Texts in two languages with copies, near copies, shared passages, nulls, and one of over 2 MB."""
    rng = random.Random(7)
    text = lambda lang, n: " ".join(rng.choice(VOCABULARY[lang]) for _ in range(n))
    base, passage = text("en", 150).split(), text("de", 60)
    rows = [(text(lang, rng.randint(20, 120)), lang) for _ in range(25) for lang in ("en", "de")]
    rows += [(" ".join([*base[:k], "altered", *base[k + 1:]]), "en") for k in range(10, 100, 15)]
    rows += [(f"{text('de', 25)}\n{passage} {text('de', 10)}", "de") for _ in range(5)]
    rows += [(" ".join(base), "en"), (" ".join(base), "en"), ("  ".join(base) + "\t", None), (None, "en"), (None, None), ("", "en"), (" \n", "de"), ("12 !?", "en"), ("été", None)]
    rows += [("So they say. " + QUESTION.replace("12", "35").replace("Anna", "Berta") + " again.", "en"), (text("en", 400_000), "en")]
    rng.shuffle(rows)
    # Columns of other names than the documents' must not disturb anything.
    return [(3 * k, text, lang, "web", len(text or ""), 0.5, "mine") for k, (text, lang) in enumerate(rows)]


def pages() -> list[tuple]:
    page = "<html><head><title>x</title></head><body><nav><a href='/'>Home</a></nav><article><h1>On {0}</h1><p>Text &amp;  more\nabout {0}.</p></article><footer>Imprint</footer></body></html>"
    rows = [(k, f"http://a/{k}", page.format(f"matter {k % 6}")) for k in range(9)]
    return [*rows, (20, None, None), (21, "http://a/empty", ""), (22, "http://a/null", None)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    into = str(tmp_path_factory.mktemp("tables"))
    rng = random.Random(3)
    vectors = [(k, [rng.uniform(-1, 1) for _ in range(8)]) for k in range(150)] + [(200, None), (201, [None] * 8), (202, [math.nan] * 8)]
    tables = {"documents": (documents(), "doc_id long, text string, lang string, source string, n_chars long, score double, kept string"),
              "pages": (pages(), "page_id long, url string, html string"), "benchmark": ([(5, QUESTION), (6, None)], "item_id long, text string"),
              "embeddings": (vectors, "vec_id long, embedding array<float>")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{into}/{name}.parquet")
    return into


def texts() -> dict[int, str | None]:
    return {r[0]: r[1] for r in documents()}


def sha(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def rows_of(df, *columns):
    rows = [tuple(r) for r in df.select(*columns).collect()]
    assert len({r[0] for r in rows}) == len(rows)
    return {r[0]: r[1:] for r in rows}


def test_languages(spark, folder):
    found = rows_of(queries.predict_languages(spark, folder), "doc_id", "held_out", "lang_pred", "score")
    assert {k: v[0] for k, v in found.items()} == {k: zlib.crc32(str(k).encode()) % 3 == 1 for k in texts()}
    for doc_id, text, lang, *_ in documents():
        _, predicted, score = found[doc_id]
        assert 0 <= score <= 1
        if not re.search(r"[^\W\d_]", text or ""):
            assert predicted == "und"
        elif lang:
            assert predicted == lang


def test_shards(spark, folder):
    rows = queries.shard_documents(spark, folder).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {k: (len((x or "").encode()) + 16, zlib.crc32((x or "").encode())) for k, x in texts().items()}
    slots = collections.defaultdict(list)
    for r in rows:
        assert r.law == "rows" and r.grown_shard is None
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(40)) and all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_exact_duplicates(spark, folder):
    groups = collections.defaultdict(list)
    for k, text in texts().items():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(k)
    expected = {k: (min(ids), len(ids), k == min(ids), sha(text)) for text, ids in groups.items() for k in ids}
    assert rows_of(queries.find_exact_duplicates(spark, folder), "doc_id", "keep_id", "group_size", "kept", "text_sha256") == expected


def test_benchmark_leaks(spark, folder):
    expected = {k: (True, [5]) if "Berta" in (x or "") else (False, []) for k, x in texts().items()}
    assert rows_of(queries.find_benchmark_leaks(spark, folder), "doc_id", "contaminated", "leaked_items") == expected


def test_near_duplicates(spark, folder):
    sets = {}
    for k, text in texts().items():
        words = WORD.findall((text or "").lower())
        sets[k] = {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    root = {k: k for k in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {k: low if x == high else x for k, x in root.items()}
    assert len(set(root.values())) < len(root) - 5
    expected = {k: (len(sets[k]), root[k], k == root[k]) for k in sets}
    assert rows_of(queries.group_near_duplicates(spark, folder), "doc_id", "n_shingles", "component_id", "kept") == expected


def covered(units: dict[int, list | bytes], size: int, within: bool) -> dict[int, list[bool]]:
    """Which units lie in a window that starts earlier too; within the same row only if asked."""
    first, marks = {}, {}
    for k in sorted(units):
        own, until, found = units[k], 0, [False] * len(units[k])
        for i in range(len(own) - size + 1):
            place = first.setdefault(hash(tuple(own[i:i + size]) if within else own[i:i + size]), (k, i))
            if place[0] < k or (within and place < (k, i)):
                found[max(i, until):i + size] = [True] * (i + size - max(i, until))
                until = i + size
        marks[k] = found
    return marks


def test_repeated_phrases(spark, folder):
    words = {k: WORD.findall(x or "") for k, x in texts().items()}
    marks = covered(words, 20, within=True)
    expected = {k: (len(x), sum(marks[k]), sha(" ".join(w for w, gone in zip(x, marks[k], strict=True) if not gone))) for k, x in words.items()}
    assert rows_of(queries.remove_repeated_phrases(spark, folder), "doc_id", "n_words", "n_removed", "kept_sha256") == expected


def test_repeated_strings(spark, folder):
    data = {k: (x or "").encode() for k, x in texts().items()}
    marks = covered(data, 50, within=False)
    expected = {}
    for k, body in data.items():
        gone = marks[k]
        spans = sum(gone[i] and not (i and gone[i - 1]) for i in range(len(gone)))
        expected[k] = (len(body), sum(gone), spans, sha(bytes(b for b, x in zip(body, gone, strict=True) if not x)))
    assert rows_of(queries.remove_repeated_strings(spark, folder), "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256") == expected


def test_main_texts(spark, folder):
    text = lambda k: f"On matter {k % 6}\n\nText & more about matter {k % 6}." if k < 9 else ""
    assert rows_of(queries.extract_main_texts(spark, folder), "page_id", "url", "text", "n_chars") == {k: (url, text(k), len(text(k))) for k, url, _ in pages()}


def test_archives(spark, folder):
    first, expected = {}, {}
    for k, _, html in pages():
        body = (html or "").encode()
        keeper = first.setdefault(body, k)
        expected[k] = (len(body), base64.b32encode(hashlib.sha1(body).digest()).decode(), "response" if keeper == k else "revisit", None if keeper == k else keeper)
    assert rows_of(queries.archive_pages(spark, folder), "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to") == expected


def test_nearest_vectors(spark, folder):
    whole = {r.vec_id: [math.floor(256 * x) for x in r.embedding] for r in queries.table(spark, folder, "embeddings").where("vec_id < 200").collect()}
    expected = []
    for q in (0, 50, 100):
        best = sorted((-sum(a * b for a, b in zip(whole[q], x, strict=True)), k) for k, x in whole.items() if k != q)[:5]
        expected += [(q, rank + 1, k, -score) for rank, (score, k) in enumerate(best)]
    assert sorted(map(tuple, queries.search_nearest_vectors(spark, folder).select("query_id", "rank", "vec_id", "score").collect())) == expected


def test_pipeline_keeps_one_clean_text_of_each_group(spark, folder, tmp_path):
    short = f"{tmp_path}/tables"
    for name in ("documents", "benchmark"):
        queries.table(spark, folder, name).where(F.length("text") < 100_000).write.parquet(f"{short}/{name}.parquet")
    tokens = corpus_pipeline.run(spark, short)
    kept = {r.doc_id for r in tokens.select("doc_id").distinct().collect()}
    known = {k: x for k, x in texts().items() if len(x or "") < 100_000}
    assert kept < set(known) and all(re.search(r"[^\W\d_]", known[k]) and "Berta" not in known[k] for k in kept)
    unique = [k for k, x in known.items() if x and "altered" not in x and len(x) > 100 and "Berta" not in x and list(known.values()).count(x) == 1 and "  " not in x]
    assert sum(k in kept for k in unique) >= len(unique) - 1
