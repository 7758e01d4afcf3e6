"""Corpus operators against brute force, exact round trips and held-out accuracy, on small invented texts."""

import hashlib
import os
import re
import shutil
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablekit.llm import exact_dedup, language_id, licenses, minhash_dedup, mixing, packing, perplexity, substring_dedup, suffix_dedup, token_files
from tablekit.llm.arrays import mix
from tablekit.llm.components import connected
from tablekit.llm.tokenizing import Encoder, vocabulary

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copy string, block int"


def invented(seed=1, count=40):
    """Texts of invented words: copies, near copies, shared passages, runs of a word, and odd rows."""
    rng = np.random.default_rng(seed)
    vocab = ["".join(rng.choice(list("abdegiklmnorstuvé"), rng.integers(2, 8))) for _ in range(400)]
    text = lambda n: " ".join(rng.choice(vocab, n))
    passage, texts = text(60), [text(int(rng.integers(1, 160))) for _ in range(count)]
    texts += [texts[0], texts[1].replace(" ", "\n\t"), texts[2] + " ende", f"{text(30)} {passage} {text(20)}", f"{passage} {text(9)}", passage]
    base = text(200).split()
    for k in range(6):  # near copies that differ in a word or more
        words = list(base)
        words[k * 30] = "anders"
        texts.append(" ".join(words))
    texts += ["na " * 90, "na " * 50 + "o", None, "", "  \n ", "x", "mia 中文 ☃ " + passage[:205], text(3000)]
    return texts


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(invented()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, None, "s" if k % 3 else None, None, "c", 7) for k, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def covered(units, length):
    """By brute force: units in a window that also starts elsewhere."""
    window = lambda q, i: q[i : i + length] if isinstance(q, bytes) else tuple(q[i : i + length])
    seen = Counter(window(q, i) for q in units.values() for i in range(len(q) - length + 1))
    out = {}
    for k, q in units.items():
        out[k] = np.zeros(len(q), bool)
        for i in range(len(q) - length + 1):
            if seen[window(q, i)] > 1:
                out[k][i : i + length] = True
    return out


def test_repeated_words(docs, texts, empty):
    units = {k: (t or "").encode().split() for k, t in texts.items()}
    want = {k: (len(m), int(m.sum()), b" ".join(w for w, gone in zip(units[k], m) if not gone).decode()) for k, m in covered(units, 35).items()}
    assert {r[0]: tuple(r)[1:] for r in substring_dedup.remove_repeats(docs).collect()} == want
    assert sum(gone for _, gone, _ in want.values()) > 300
    assert substring_dedup.remove_repeats(empty).count() == 0


def test_repeated_bytes(docs, texts, empty):
    units = {k: (t or "").encode() for k, t in texts.items()}
    want = {}
    for k, m in covered(units, 200).items():
        want[k] = (len(m), int(m.sum()), int((np.diff(np.append(0, m.astype(int))) == 1).sum()), np.frombuffer(units[k], np.uint8)[~m].tobytes())
    assert {r[0]: (*r[1:4], bytes(r[4])) for r in suffix_dedup.remove_repeats(docs).collect()} == want
    assert suffix_dedup.remove_repeats(empty).count() == 0


def test_exact_copies(docs, texts, empty):
    groups = defaultdict(list)
    for k, t in texts.items():
        groups[hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", t or "").encode()).hexdigest()].append(k)
    want = sorted((k, min(ids), len(ids), k == min(ids), digest) for digest, ids in groups.items() for k in ids)
    assert sorted(map(tuple, exact_dedup.exact_duplicates(docs).collect())) == want
    kept = exact_dedup.drop_exact_duplicates(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(map(min, groups.values()))
    assert exact_dedup.exact_duplicates(empty).count() == 0


def test_near_copies(docs, texts, empty):
    sets = {}
    for k, t in texts.items():
        words = (t or "").lower().encode().split()
        sets[k] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {k: k for k in sets}
    for _ in sets:  # labels spread along links
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    want = {k: (len(s), group[k], group[k] == k) for k, s in sets.items()}
    assert {r[0]: tuple(r)[1:] for r in minhash_dedup.near_duplicates(docs).collect()} == want
    assert minhash_dedup.near_duplicates(empty).count() == 0


def test_links_join_each_component_once():
    base = np.arange(100, dtype=np.uint64)
    sets = [np.append(base[:95], base[:5] + np.uint64(1000 * k)).tobytes() for k in range(1, 9)] + [base[:60].tobytes()]
    ids, everyone = np.arange(10, 19), np.ones(9, bool)
    links = minhash_dedup.joining_links(ids, ids, sets, everyone, everyone)
    assert len(links) == 7 and {x for link in links for x in link} == set(range(10, 18))
    joined = np.where(ids < 18, 10, 18)
    assert minhash_dedup.joining_links(ids, joined, sets, everyone, everyone) == []


def test_components_of_a_long_chain(spark, scratch):
    links = spark.createDataFrame([(k, k + 1) for k in range(1, 70)] + [(100, 200)], "a long, b long")
    assert {tuple(r) for r in connected(links, scratch).collect()} == {(k, 1) for k in range(2, 71)} | {(200, 100)}


def test_packing_holds_each_id_once(docs, texts, empty):
    tokenizer = Tokenizer.from_str(vocabulary("word_bpe_49k.json"))
    pieces = packing.pack_documents(docs, vocabulary("word_bpe_49k.json"), length=256).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for k, t in texts.items():
        ids = np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
        assert b"".join(bytes(p.ids) for p in sorted(by_doc[k], key=lambda p: p.start)) == ids
    for sequence in by_sequence.values():
        ends = np.cumsum([p.length for p in sorted(sequence, key=lambda p: p.offset)])
        assert [p.offset for p in sorted(sequence, key=lambda p: p.offset)] == [0, *ends[:-1]]
        assert ends[-1] <= 256
    assert sum(sum(p.length for p in s) < 256 for s in by_sequence.values()) == 1
    assert packing.pack_documents(empty, vocabulary("word_bpe_49k.json")).count() == 0


@pytest.mark.parametrize("name,keep_space", [("word_bpe_49k.json", False), ("byte_bpe_50k.json", True)])
def test_remembered_words_encode_as_whole_texts(name, keep_space):
    tokenizer = Tokenizer.from_str(vocabulary(name))
    tokenizer.encode_special_tokens = True
    encode = Encoder(vocabulary(name), keep_space)
    texts = [
        "It's ÉTÉ, été. Été!! STRASSE straße''s we'll don't, o'clock' a.b (c) d9, 9d.  x\n\ny\tz ",
        "e\u0301te\u0301, I\u0307zmir İzmir ΣΑΣ σας× a÷b ª º µ. <|endoftext|> a<|endoftext|>, _x_ `y` 中文, a\u00a0b \u2028c",
        "'sun 'tis s's 're're x'S. ... , ,, \r\n  end.",
    ]
    rng = np.random.default_rng(4)
    texts += ["".join(rng.choice(list("abSTé É'.,!  \n7ß"), 300)) for _ in range(200)]
    assert encode([t.encode() for t in texts]) == [np.array(tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]


def test_few_words_are_learned_at_once(monkeypatch):
    encode, learned = Encoder(vocabulary("word_bpe_49k.json"), False), []
    learn = encode._learn
    monkeypatch.setattr(encode, "_learn", lambda pieces: (learned.append(len(pieces)), learn(pieces)))
    texts = [" ".join(f"w{k}" for k in range(n, n + 1000)).encode() for n in range(0, 200_000, 1000)]
    assert len(encode([*texts, None])) == 201
    assert sum(learned) == 200_000 and max(learned) < 60_000


def test_documents_are_counted_once_for_each_id(spark):
    rows = [(bytes(np.array(ids, "<u4")),) for ids in ([5, 5, 2], [2], [70_000, 5, 70_000, 2])]
    assert packing.document_frequencies(spark.createDataFrame(rows, "ids binary")) == {2: 3, 5: 2, 70_000: 1}


def test_documents_are_placed_by_their_least_waits():
    rng = np.random.default_rng(3)
    ids, rarity = [rng.integers(0, 40, n).astype("<u4") for n in (1, 2, 3, 50, 200)], np.linspace(0.1, 4, 40)
    docs, terms, weights = packing.term_weights(ids, rarity, 50.0)
    chance = ((mix(np.arange(1, 41, dtype=np.uint64)) >> np.uint64(11)) + np.uint64(1)) / 2.0**53
    for doc, place in enumerate(packing.places(ids, np.arange(5), rarity, 50.0)):
        own = sorted((-np.log(chance[t]) / w, t) for d, t, w in zip(docs, terms, weights, strict=True) if d == doc)
        drawn = [t + 1 for _, t in own[: packing.PLACE_TERMS]]
        assert place.ljust(20, b"\0") == np.array([*drawn, *[0] * (packing.PLACE_TERMS - len(drawn)), doc], ">u4").tobytes()


@pytest.mark.parametrize("name,keep_space", [("word_bpe_49k.json", False), ("byte_bpe_50k.json", True)])
def test_plain_words_need_only_merges(monkeypatch, name, keep_space):
    tokenizer, encode, others = Tokenizer.from_str(vocabulary(name)), Encoder(vocabulary(name), keep_space), []
    ids = encode._ids
    monkeypatch.setattr(encode, "_ids", lambda texts, *rest: (others.extend(texts), ids(texts, *rest))[1])
    text = "the straße été " + " ".join(f"a{chr(k)}b" for k in range(0xDF, 0x100) if k != 0xF7)
    assert encode([text.encode()]) == [np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()]
    assert others == []


def test_token_files_round_trip(spark, docs, texts, empty, scratch):
    tokenizer = Tokenizer.from_str(vocabulary("byte_bpe_50k.json"))
    token_files.write_token_files(docs, f"{scratch}/ids", vocabulary("byte_bpe_50k.json"))
    stored = {r.doc_id: r.ids for r in spark.read.parquet(f"{scratch}/ids").collect()}
    places = {r.doc_id: r for r in token_files.token_positions(spark, f"{scratch}/ids").collect()}
    start = 0
    for k, t in sorted(texts.items()):
        assert stored[k] == [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0]
        assert (places[k].start, places[k].n_tokens) == (start, len(stored[k]))
        start += len(stored[k])
    sums = {r.ids_crc32 for r in token_files.token_checksums(spark, f"{scratch}/ids").collect()}
    assert sums == {zlib.crc32(np.array(ids, "<u4").tobytes()) for ids in stored.values()}
    token_files.write_token_files(empty, f"{scratch}/none", vocabulary("byte_bpe_50k.json"))
    assert token_files.token_positions(spark, f"{scratch}/none").count() == 0


def test_mixture_meets_its_rates(spark, empty):
    rows = [(k, "w" * 9, None, "a" if k % 4 else "b", None, None, None) for k in range(8000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = mixing.mix_sources(docs, {"a": 1.0, "b": 1.0})
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert all(abs(n - 4000) < 250 for n in counts.values())
    of_b = Counter(Counter(r.doc_id for r in mixed.where("source = 'b'").collect()).values())
    assert abs(of_b[2] / 2000 - 2 * np.exp(-2)) < 0.04  # Poisson with mean 2
    order = [r.doc_id for r in mixed.collect()]
    assert abs(np.corrcoef(order, range(len(order)))[0, 1]) < 0.05
    assert order == [r.doc_id for r in mixing.mix_sources(docs, {"a": 1.0, "b": 1.0}).collect()]
    assert mixing.mix_sources(empty).count() == 0


def spoken(seed, count):
    """Invented languages that differ in their letters, as (id, text, lang)."""
    rng = np.random.default_rng(seed)
    letters = {"aa": list("aeioklmnp"), "bb": list("uyeürstzh"), "cc": list("aouijvdgb")}
    for k in range(count):
        lang = list(letters)[k % 3]
        yield k, " ".join("".join(rng.choice(letters[lang], rng.integers(2, 9))) for _ in range(60)), lang


def test_languages_of_unseen_texts(spark, empty):
    learn = spark.createDataFrame(list(spoken(1, 90)), "doc_id long, text string, lang string")
    model = language_id.fit_on_sample(learn)
    other = [*spoken(2, 60), (900, None, None), (901, " 12 -- ", None), (902, "", None)]
    test = spark.createDataFrame(other, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language_id.predict_languages(test, model).collect()}
    assert np.mean([found[k].lang_pred == lang for k, _, lang in spoken(2, 60)]) > 0.95
    assert {(found[k].lang_pred, found[k].score) for k in (900, 901, 902)} == {("und", 0.0)}
    first, second = (next(t for _, t, lang in spoken(3, 9) if lang == name) for name in ("aa", "bb"))
    labels, _, _ = language_id.label_words(model, [f"{first} {second}".encode()])
    assert (labels.argmax(1) == np.repeat([0, 1], 60)).mean() > 0.95  # a text that switches language
    nothing = language_id.fit_on_sample(empty)
    assert {r.lang_pred for r in language_id.predict_languages(test, nothing).collect()} == {"und"}


def test_quality_counts_and_bands(spark, empty):
    rows = list(spoken(5, 240)) + [(900, None, "aa"), (901, "ma ma ma " * 30, "aa"), (902, " ".join("qxwfcqx"[k % 5 :] for k in range(70)) + " #$ <b>\nkx\nkx", "aa")]
    found = {r.doc_id: r for r in perplexity.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert sum(found[k].kept for k in range(240)) > 235
    assert (found[901].n_repeat_words, found[901].base_failed) == (90, True)
    assert (found[902].n_symbols, found[902].n_dup_lines) == (4, 1)
    assert not found[900].kept and found[900].n_words == 0 and not found[902].kept
    assert perplexity.judge_quality(empty).count() == 0


def test_words_in_random_order_are_rejected(spark):
    # Made-up language in which each word has three successors.
    rng = np.random.default_rng(11)
    vocab = ["".join(rng.choice(list("abdegiklmnorstu"), 5)) for _ in range(300)]
    rows = []
    for k in range(200):
        at = [int(rng.integers(300))]
        while len(at) < 150:
            at.append((at[-1] * 7 + int(rng.integers(3))) % 300)
        rows.append((k, " ".join(vocab[i] for i in at), "aa"))
    rows += [(1000 + k, " ".join(rng.permutation(rows[k][1].split())), "aa") for k in range(5)]
    found = {r.doc_id: r for r in perplexity.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert sum(found[k].kept for k in range(200)) > 195
    for k in range(5):
        assert found[1000 + k].perplexity == pytest.approx(found[k].perplexity) and found[1000 + k].word_perplexity > 5 * found[k].word_perplexity
        assert not found[1000 + k].kept and not found[1000 + k].base_failed


def test_smoothed_probabilities_sum_to_one():
    keys, _ = perplexity.ngram_keys([text.encode() for _, t, _ in spoken(7, 9) for text in t.split()])
    model = perplexity.Smoothed(*np.unique(keys, return_counts=True))
    for context in (0, int(keys[40]) >> 6, 12345):
        following = context << 6 | np.arange(64)
        assert model.probability(following).sum() == pytest.approx(1)


def test_licenses(spark, empty):
    header = licenses.PARAGRAPHS["GPL-3.0"].replace("redistribute", "share", 1).replace(" ", "\n# ", 5)
    rows = [(1, "mo ke\nReleased under the MIT License.\nlo"), (2, f"ka {header} mo"), (3, "the license of a fisher"), (4, None), (5, "mit")]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license) for r in found} == {(1, "MIT"), (2, "GPL-3.0")}
    assert [r.first_word for r in found if r.doc_id == 1] == [2]
    assert licenses.find_licenses(empty).count() == 0


def test_stages_keep_the_columns(spark, docs):
    from tablekit.llm import stages

    for stage in (stages.keep_known_languages, stages.keep_first_copies, stages.keep_one_of_near_copies, stages.mix_to_targets):
        assert stage(spark, docs, "").columns == docs.columns
    assert docs.where(F.col("doc_id").isNull()).count() == 0


def test_texts_stay_where_no_language_is_given(spark, docs, texts):
    from tablekit.llm import stages

    kept = {r.doc_id for r in stages.keep_known_languages(spark, docs, "").collect()}
    assert kept == {k for k, t in texts.items() if any(map(str.isalpha, t or ""))}


def test_stages_decide_row_by_row(spark):
    from tablekit.llm import stages

    clean = {k: text for k, text, _ in spoken(8, 6)}
    near = clean[0] + " ende"
    rows = [(None, clean[1]), (None, ""), (2, clean[2]), (2, None), (3, clean[0]), (4, near), (4, clean[4]), (None, clean[5]), (None, near + " mo")]
    docs = spark.createDataFrame([(k, text, "aa", None, None, None, None) for k, text in rows], SCHEMA)
    read = lambda found: Counter((r.doc_id, r.text) for r in found.collect())
    lettered = stages.keep_known_languages(spark, docs, "")
    assert read(lettered) == Counter(x for x in rows if x[1])
    assert read(stages.keep_one_of_near_copies(spark, lettered, "")) == Counter([rows[k] for k in (0, 2, 4, 6, 7)])


def test_near_copies_from_the_threshold_on(spark):
    from tablekit.llm import stages

    words = [f"w{k}" for k in range(104)]
    # 100 runs of five words each, 90 of them in both texts: a similarity of 90 / 110 = 0.82.
    rows = [(1, " ".join(words)), (2, " ".join(words[:94] + [f"v{k}" for k in range(10)]))]
    docs = spark.createDataFrame([(k, text, None, None, None, None, None) for k, text in rows], SCHEMA)
    assert [r.doc_id for r in stages.keep_one_of_near_copies(spark, docs, "").collect()] == [1]
    assert minhash_dedup.near_duplicates(docs).where("kept").count() == 2
    assert [minhash_dedup.band_count(p) for p in (80, 85)] == [28, 20]


def test_packing_puts_texts_of_one_subject_together(spark, monkeypatch):
    rng = np.random.default_rng(3)
    known = Tokenizer.from_str(vocabulary("word_bpe_49k.json"))
    words = [w for a in "bdfgklmnprstvz" for b in "aeiou" for c in "dgklmnprstbw" if len(known.encode(w := a + b + c, add_special_tokens=False).ids) == 1]
    common, subjects = words[:40], np.reshape(words[40:200], (40, 4))  # each subject has four words of its own
    rows = [(k, " ".join(rng.permutation([*rng.choice(common, 30), *np.repeat(subjects[k % 40], 8)]))) for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    monkeypatch.setattr(packing, "SHARD_TOKENS", 2_000)
    pieces = packing.pack_documents(docs, vocabulary("word_bpe_49k.json"), length=256).collect()
    assert {p.doc_id for p in pieces} == set(range(400))
    shard = {p.doc_id: p.sequence_id >> 32 for p in pieces}
    assert len(set(shard.values())) > 10 and max(Counter(shard.values()).values()) < 80
    together = np.mean([shard[a] == shard[b] for a in range(400) for b in range(a % 40, 400, 40) if a != b])
    assert together > 0.3  # by chance less than 0.1


def test_neighbours_by_every_term():
    ids = [np.arange(40), np.array([39, 50]), np.array([60, 61]), np.array([0, 1, 39])]
    index = packing.Index(ids, np.linspace(2, 1, 70))
    assert index.neighbours(0, np.array([False, True, True, True])).tolist() == [3, 1]
    assert index.neighbours(0, np.array([False, True, False, False])).tolist() == [1]
    assert index.neighbours(0, np.zeros(4, bool)).tolist() == []


def test_languages_without_spaces_count_by_letters():
    rng = np.random.default_rng(9)
    run = lambda size: "".join(rng.choice(list("的一是不了在人有我他这中大来上国个到说们"), size))
    learn = [(text.encode(), lang) for _, text, lang in spoken(1, 60)] + [(run(300).encode(), "zz") for _ in range(20)]
    model = language_id.fit(learn)
    other = next(text for _, text, lang in spoken(2, 9) if lang == "aa")
    page = run(3000) + " " + " ".join(other.split()[:10])
    found, letters, sizes = language_id.label_words(model, [page.encode(), None, other.encode()])
    assert sizes.sum() == len(found) and sizes[1] == 0
    assert letters[: sizes[0]].sum() == sum(map(str.isalpha, page))  # every letter counts once
    names, _ = language_id._predict(model, pa.array([page, other, "— 12 …", run(5)]))
    assert names == ["zz", "aa", "und", "zz"]


def test_languages_of_a_text_do_not_depend_on_its_cuts(monkeypatch):
    model = language_id.fit([(text.encode(), lang) for _, text, lang in spoken(1, 60)])
    long = " ".join(text for _, text, _ in spoken(3, 90)).encode()
    whole, _, sizes = language_id.label_words(model, [long, b"mo", long])
    assert sizes[0] == len(long.split()) > 5 * language_id.SPAN
    monkeypatch.setattr(language_id, "SPAN", 10**9)
    monkeypatch.setattr(language_id, "FEATURE_BYTES", 1 << 30)
    assert np.abs(whole - language_id.label_words(model, [long, b"mo", long])[0]).max() < 1e-3


def test_the_language_stage_carries_any_column(spark):
    from tablekit.llm import stages

    rows = [(k, text, lang, 1, "x", None) for k, text, lang in spoken(4, 30)] + [(40, "12", "aa", 2, "y", 1.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int, lang_pred string, place double")
    kept = stages.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns and Counter(map(tuple, kept.collect())) == Counter(rows[:30])


def test_clean_texts_without_a_language_are_kept(spark):
    rows = [(k, text, None) for k, text, _ in spoken(5, 90)] + [(900, None, None)]
    found = {r.doc_id: r for r in perplexity.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert all(found[k].kept for k in range(90)) and not found[900].kept


def test_files_are_in_order_of_their_numbers(spark, scratch):
    for number, doc in ((99999, 1), (100000, 2), (9, 0)):
        rows = spark.createDataFrame([(doc, 10 + doc, [1])], "doc_id long, n_tokens int, ids array<int>")
        path = f"{scratch}/one{doc}"
        rows.coalesce(1).write.parquet(path)
        part = next(name for name in os.listdir(path) if name.startswith("part-"))
        os.makedirs(f"{scratch}/all", exist_ok=True)
        shutil.copy(f"{path}/{part}", f"{scratch}/all/part-{number:05d}-x.parquet")
    places = token_files.token_positions(spark, f"{scratch}/all").collect()
    assert {r.doc_id: r.start for r in places} == {0: 0, 1: 10, 2: 21}


def test_stages_leave_clashing_columns_alone(spark):
    from tablekit.llm import stages

    names = ["score", "_steps", "_source", "_row", "_digest_of_row", "copy", "others", "digest"]
    rows = [(k, text, lang, "web", *(f"{name} {k}" for name in names)) for k, text, lang in spoken(6, 40)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "lang", "source", *names])
    for stage in (stages.keep_known_languages, stages.keep_first_copies, stages.keep_one_of_near_copies):
        assert sorted(map(tuple, stage(spark, docs, "").collect())) == rows
    mixed = stages.mix_to_targets(spark, docs, "")
    assert mixed.columns == docs.columns and {tuple(r) for r in mixed.collect()} <= set(rows)


def test_no_text_is_repeated_without_end(spark):
    rows = [(k, "w" * 2000, "large") for k in range(3000)] + [(9000, "w" * 20, "tiny")]
    rates = mixing.source_rates(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {r.source: r.rate for r in rates.collect()}["tiny"] == mixing.MOST
