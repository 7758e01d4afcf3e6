"""Rearranged texts, phrases and web archives against brute force and exact round trips, on small invented rows."""

import base64
import datetime as dt
import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablekit.llm import collocations, fill_in_middle, web_archives

# Columns beside those that are read have names that the operators use themselves.
DOCS = "doc_id long, text string, lang string, n long, h1 string, output string, shard int, w1 string, word string"


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(2)
    words = ["".join(rng.choice(list("aeiklmnoé☃"), rng.integers(1, 4))) for _ in range(30)]
    marks = [" ", " ", " ", "  ", ", ", ". ", "\n", "\t"]
    text = lambda n: "".join(str(rng.choice(words)) + str(rng.choice(marks)) for _ in range(n))
    rows = [(k, text(int(rng.integers(1, 60))), ["aa", "bb", None][k % 3]) for k in range(60)]
    rows += [(100, None, "aa"), (101, "", None), (102, " \n ", "bb"), (103, "Ab aB <P> ab", "aa"), (104, "é", "aa"), (105, "😀 ab c é", None)]
    rows += [(106 + k, "Big Red Bus go; big red bus", "aa") for k in range(4)] + [(0, rows[0][1], None), (None, "no id here", "bb"), (120, text(20000), "bb")]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(*row, 1, "x", "y", 2, "z", "w") for row in texts], DOCS).repartition(5).cache()


def rearranged(doc_id, text):
    text, key = text or "", "" if doc_id is None else doc_id
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    draws = hashlib.sha256(f"42:{key}".encode()).hexdigest()
    h = [int(draws[k : k + 8], 16) % m for k, m in zip((0, 8, 16, 24), (len(units) + 1, len(units) + 1, 100, 100))]
    a, b = sorted(h[:2])
    p, m, s = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if not text or h[2] >= 50 or re.search("<[PSM]>", text):
        return doc_id, len(units), "plain", None, None, text
    if h[3] < 80:
        return doc_id, len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return doc_id, len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_middles_cut_between_words(spark, docs, texts):
    found = fill_in_middle.fill_in_middle(docs)
    assert Counter(map(tuple, found.collect())) == Counter(rearranged(k, t) for k, t, _ in texts)
    assert set(found.select("form").distinct().toPandas().form) == {"plain", "spm", "psm"}
    back = found.select("doc_id", fill_in_middle.restored(F.col("output"), F.col("form")))
    assert Counter(map(tuple, back.collect())) == Counter((k, t or "") for k, t, _ in texts)
    assert fill_in_middle.fill_in_middle(docs.limit(0)).count() == 0


def test_middles_cut_between_characters(docs, texts):
    found = fill_in_middle.fill_in_middle(docs, by="character", rate=100, suffix_first=0)
    back = found.withColumn("text", fill_in_middle.restored(F.col("output"), F.col("form"))).collect()
    assert Counter((r.doc_id, r.text) for r in back) == Counter((k, t or "") for k, t, _ in texts)
    assert all(r.n == len(r.text) for r in back)
    for r in back:
        if r.form == "psm":
            assert r.output.startswith("<P>" + r.text[: r.prefix_chars] + "<S>")
            assert r.output.endswith("<M>" + r.text[r.prefix_chars : r.prefix_chars + r.middle_chars])


def test_character_index_converts_both_ways():
    text = "aé☃😀b\n中z"
    index = fill_in_middle.CharacterIndex(np.frombuffer(text.encode(), np.uint8))
    places = np.array([len(text[:k].encode()) for k in range(len(text) + 1)])
    assert index.characters(places).tolist() == list(range(len(text) + 1))
    assert index.bytes(np.arange(len(text) + 1)).tolist() == places.tolist()


def collocated(rows, least, best):
    found, total = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        text = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in (1, 2, 3, 4):
                found[lang or "und"].update(tuple(words[k : k + size]) for k in range(len(words) - size + 1))
    for lang, f in found.items():
        often = [p for p, a in f.items() if len(p) > 1 and a >= least]
        around = Counter()
        for p in often:
            for size in range(2, len(p)):
                for k in range(len(p) - size + 1):
                    around[p[k : k + size]] = max(around[p[k : k + size]], f[p])
        scored = []
        for p in often:
            if 100 * around[p] < 80 * f[p]:
                score, k = min((2000000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:best], 1):
            yield lang, rank, phrase.decode(), -a, left, right, total[lang], -score


@pytest.mark.parametrize("least,best,shards", [(3, 2000, 3), (4, 7, 2), (2, 50, 1)])
def test_phrases(docs, texts, least, best, shards):
    found = sorted(map(tuple, collocations.mine_collocations(docs, least, best=best, shards=shards).collect()))
    assert found == sorted(collocated(texts, least, best))
    assert {len(row[2].split(" ")) for row in found} >= {2, 3}


def test_phrases_that_share_slots_are_counted_once_in_each_shard(docs):
    read = lambda slots: Counter(map(tuple, collocations.count_phrases(docs, 3, shards=4, slots=slots)[0].collect()))
    assert read(16) == read(1 << 20)


def test_each_frequent_phrase_is_spelled_once(docs):
    known, spelled = collocations.count_phrases(docs.repartition(4), 3)
    longer = sorted((name, n) for name, n in known.collect() if name & 3)
    assert longer and longer == sorted((row.name, row.a) for row in spelled.select("name", "a").collect())


def test_no_phrases_in_an_empty_table(docs):
    assert collocations.mine_collocations(docs.limit(0)).count() == 0
    assert collocations.mine_collocations(docs.where("doc_id = 100")).count() == 0


PAGES = "page_id long, url string, html string, digest string, first long, file string, crawled timestamp_ntz"


@pytest.fixture(scope="module")
def pages(spark):
    rng = np.random.default_rng(6)
    same = "<p>shared\r\n\r\nWARC/1.1\r\n</p>"
    html = [same if k % 3 == 0 else f"<p>{'é中'[k % 2]}{k // 2}</p>" * int(rng.integers(1, 50)) for k in range(300)]
    urls = [None, "http://www.Example.org:80/a b\n", "https://example.org/A%20b", "ftp://x.example.net", "no address"]
    day = dt.datetime(2024, 5, 1)
    rows = [(k, urls[k % 5], html[k], "d", 5, "f", day - dt.timedelta(hours=k % 7) if k % 11 else None) for k in range(300)]
    rows += [(-7, "http://a.b/", None, "d", 5, "f", day), (301, "http://a.b/", "", "d", 5, "f", day), (None, None, same, "d", 5, "f", day), (3, urls[3], same, "d", 5, "f", day)]
    return spark.createDataFrame(rows + [(310, "http://a.b/#x", "long " * 200_000, "d", 5, "f", day)], PAGES).repartition(7)


def test_archives_round_trip(spark, pages, scratch, monkeypatch):
    monkeypatch.setattr(web_archives, "MERGED_ROWS", 40)
    web_archives.write_archives(pages, f"{scratch}/warc", F.col("crawled"), archive_bytes=4000)
    index = web_archives.index_archives(spark, f"{scratch}/warc", f"{scratch}/index")
    index = index.orderBy("_metadata.file_name", "_metadata.row_index").collect()
    rows, first = pages.collect(), {}
    for r in rows:
        if r.page_id is not None:
            first[r.html or ""] = min(first.get(r.html or "", r.page_id), r.page_id)
    want = Counter()
    for r in rows:
        payload, holder = (r.html or "").encode(), first[r.html or ""]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        kind = ("response", None) if r.page_id == holder else ("revisit", holder)
        want[(r.page_id, r.crawled or dt.datetime(1970, 1, 1), *kind, len(payload), digest)] += 1
    assert Counter((r.page_id, r.captured_at, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest) for r in index) == want
    histories = [(r.url_key, r.captured_at, r.page_id is not None, r.page_id or 0) for r in index]
    assert histories == sorted(histories)
    assert {r.url_key for r in index} == {"", "org,example)/a%20b%0a", "org,example)/a%20b", "net,example,x)/", "no%20address", "b,a)/"}
    assert len({r.file for r in index}) > 20
    html = {r.page_id: r.html for r in rows}
    files = {r.path.rsplit("/", 1)[1]: bytes(r.content) for r in spark.read.format("binaryFile").load(f"{scratch}/warc").collect()}
    for r in index:
        record = files[r.file][r.offset : r.offset + r.length]
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
        if r.record_type == "response":
            assert record.endswith((html[r.page_id] or "").encode() + b"\r\n\r\n")


def test_damaged_and_empty_archives(spark, pages, scratch):
    web_archives.write_archives(pages.limit(0), f"{scratch}/none")
    assert web_archives.index_archives(spark, f"{scratch}/none", f"{scratch}/index").count() == 0
    with pytest.raises(ValueError, match="no record at byte 0"):
        next(web_archives.records(b"plain text"))


@pytest.mark.parametrize("runs", [0, 1, 2, 3, 7, 16])
def test_runs_merge_in_order(runs):
    rng = np.random.default_rng(runs)
    keys = [(int(x),) for _ in range(runs) for x in np.sort(rng.integers(0, 50, rng.integers(1, 40)))]
    assert [keys[k] for k in web_archives.merged_order(keys)] == sorted(keys)
