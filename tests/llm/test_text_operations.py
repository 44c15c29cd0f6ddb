"""The text operations against brute force, round trips and held-out labels, on small made-up texts.

All texts, pages and licences' holders here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetsync.llm import benchmark_leaks, exact_duplicates, licences, main_text, mixing, near_duplicates
from fleetsync.llm import quality, repeated_passages, token_counts, token_files
from fleetsync.llm.groups import connect
from fleetsync.llm.html_blocks import blocks
from fleetsync.llm.known_licences import BSD_3, ISC, LONG_TEXTS, MIT
from fleetsync.llm.page_layouts import labelled_pages
from fleetsync.llm.words import TextEncoder, encoder, tokenizer_path
from fleetsync.session import new_work_folder

DOCS = "doc_id long, text string, lang string, source string, n_chars long, epoch string, band int, part string"
SPACES = re.compile(r"[\x20\x09-\x0D]+")


def sentence(rng, n):
    return " ".join(rng.choice(["sol", "mar", "Luna,", "río", "the", "of", "stone.", "Ωmega", "x-y"]) + str(rng.randint(0, 40)) for _ in range(n))


def made_texts():
    """Copies, near copies, shared passages, and odd rows: NULL, empty, spaces only, one word, a long text."""
    rng = random.Random(3)
    base = [sentence(rng, rng.randint(1, 120)) for _ in range(40)]
    texts = list(base)
    for text in base[:15]:
        texts.append(text.replace(" ", "  \n", 3))
        words = text.split()
        words[len(words) // 2] = "changed"
        texts.append(" ".join(words))
    passage = sentence(rng, 30)
    texts += [f"{sentence(rng, 9)} {passage} {sentence(rng, 4)}" for _ in range(6)] + [passage + " " + passage]
    texts += [None, None, "", "   \t", "word", "Word", "a b c d", "a b c d", "\x0b", "é́  x y \x1c z", "<|endoftext|> it's", sentence(rng, 9000)]
    return texts


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None, "s" if i % 3 else None, None, "e", None, "p") for i, t in texts.items()]
    return spark.createDataFrame(rows, DOCS).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_encoder_equals_tokenizer_on_whole_texts(texts):
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        encoder = TextEncoder(tokenizer_path(name), remembered=50)
        assert encoder.by_word == name.startswith("word")
        plain = [t or "" for t in texts.values()]
        expected = [e.ids for e in encoder.tokenizer.encode_batch(plain, add_special_tokens=False)]
        raw = [t.encode() for t in plain]
        assert encoder.count(raw).tolist() == [len(ids) for ids in expected]
        assert [i for ids, _ in encoder.encode(raw) for i in ids.tolist()] == [i for ids in expected for i in ids]


@pytest.mark.parametrize("values", [[], [0], [0, 0, 0], [5, 5, 9], list(range(2000)), [2**62] * 3, [i * i for i in range(3000)]])
def test_elias_fano_gives_back_any_run(values):
    coded = token_files.EliasFano.encode(np.array(values, np.uint64))
    about, data = coded.parts()
    coded = token_files.EliasFano.load(about, data)
    assert coded.slice(0, len(values)).tolist() == values
    for a in range(0, len(values), 97):
        assert coded[a] == values[a]
        assert coded.slice(a, min(a + 300, len(values))).tolist() == values[a:a + 300]


def test_elias_fano_takes_little_space():
    values = np.cumsum(np.random.default_rng(1).integers(1, 1000, 10_000))
    _, data = token_files.EliasFano.encode(values).parts()
    assert len(data) * 8 / len(values) < 12


def test_token_files_round_trip(docs, texts, empty):
    tokenizer = TextEncoder(tokenizer_path("word_bpe_49k.json")).tokenizer
    found = [tuple(r) for r in token_files.encode_documents(docs).orderBy("doc_id").collect()]
    start, expected = 0, []
    for i, text in texts.items():
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        expected.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert found == expected
    assert token_files.encode_documents(empty).collect() == []


def test_a_worker_forgets_the_words_of_token_files_it_has_written(texts):
    path, written = tokenizer_path("word_bpe_49k.json"), [t.encode() for t in texts.values() if t]
    encode = encoder(path)
    before = [ids.tolist() for ids, _ in encode.encode(written)]
    assert len(encode.learned)
    assert list(token_files._write_shard(iter([]), "unused", path, 1)) == []
    assert not len(encode.learned) and not len(encode.pieces.learned)
    assert [ids.tolist() for ids, _ in encode.encode(written)] == before


def test_token_files_keep_rows_without_or_with_equal_ids(spark):
    rows = spark.createDataFrame([(None, "a"), (None, "b"), (-7, "c"), (-7, "c"), (2**62, None)], "doc_id long, text string")
    found = token_files.encode_documents(rows).orderBy("start").collect()
    assert [r["doc_id"] for r in found] == [None, None, -7, -7, 2**62]
    assert [r["start"] for r in found] == [0, 2, 4, 6, 8]


def test_token_counts_use_and_extend_the_cache(spark, docs, texts, empty):
    path = tokenizer_path("word_bpe_49k.json")
    tokenizer, cache = TextEncoder(path).tokenizer, new_work_folder(spark, "cache")
    expected = {i: (len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t in texts.items()}
    for _ in range(2):
        found = token_counts.count_tokens(docs, cache, path).collect()
        assert {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in found} == expected
        assert all(r["over_limit"] == (r["n_tokens"] > 2048) for r in found)
    stored = spark.read.parquet(cache)
    assert stored.count() == stored.select("text_digest").distinct().count()
    # A stored count is believed, so a second run does not encode again.
    version = token_counts.tokenizer_digest(path)
    planted = new_work_folder(spark, "cache")
    spark.createDataFrame([(hashlib.sha256(b"word").digest(), version, 99)], token_counts.CACHE).write.parquet(planted)
    assert token_counts.count_tokens(docs.where("text = 'word'"), planted, path).first()["n_tokens"] == 99
    assert token_counts.count_tokens(empty, cache, path).collect() == []


def test_exact_duplicates_equal_brute_force(docs, texts, empty):
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[SPACES.sub(" ", text or "")].append(i)
    expected = {(i, min(ids), len(ids), i == min(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids}
    assert {tuple(r) for r in exact_duplicates.exact_duplicates(docs).collect()} == expected
    assert exact_duplicates.exact_duplicates(empty).collect() == []


def test_exact_duplicates_with_repeated_and_missing_ids(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "c" * 40), (None, "c" * 40)], "doc_id long, text string")
    found = sorted((str(r["doc_id"]), str(r["keep_id"]), r["group_size"], r["kept"]) for r in exact_duplicates.exact_duplicates(rows).collect())
    assert found == [("1", "1", 3, True)] * 2 + [("None", "1", 3, False), ("None", "None", 1, True)] + [("None", "None", 2, True)] * 2


def shingle_groups(texts):
    sets = {}
    for i, text in texts.items():
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in group):
            break
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_near_duplicates_equal_brute_force(docs, texts, empty):
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicates.near_duplicates(docs).collect()}
    assert found == shingle_groups(texts)
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, (_, _, first) in found.items() if first}
    assert near_duplicates.near_duplicates(empty).collect() == []


def test_many_texts_that_are_almost_similar_make_few_pairs(spark, monkeypatch):
    compared, confirmed = [], near_duplicates._confirmed

    def counted(pairs, docs, folder):
        compared.append(pairs.count())
        return confirmed(pairs, docs, folder)

    monkeypatch.setattr(near_duplicates, "_confirmed", counted)
    # Any two of these texts share 140 of 204 shingles.
    shared = " ".join(f"word{i}" for i in range(144))
    texts = [(n, f"{shared} " + " ".join(f"only{n}of{i}" for i in range(32))) for n in range(150)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert len(found) == 150 and all(r["kept"] for r in found)
    assert sum(compared) < 2 * len(texts)


def test_one_of_each_is_kept_among_rows_without_an_id(spark):
    texts = ["one two three four five six", "red green blue", "red green blue", "sun moon", "one two three four five six"]
    rows = spark.createDataFrame(list(zip([1, None, None, None, None, 2], [*texts, "rain"])), "doc_id long, text string")
    found = near_duplicates.keep_one_of_each(rows).collect()
    assert sorted(r["text"] for r in found) == ["one two three four five six", "rain", "red green blue", "sun moon"]


def test_circulant_signature_estimates_similarity():
    rng = np.random.default_rng(5)
    shared, a, b = (rng.integers(0, 2**64, n, np.uint64) for n in (600, 200, 200))
    left, right = near_duplicates.signature(np.append(shared, a), 2000), near_duplicates.signature(np.append(shared, b), 2000)
    assert abs((left == right).mean() - 0.6) < 0.05


def test_connected_groups_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7)], "a long, b long")
    found = {r["doc_id"]: r["component_id"] for r in connect(links, new_work_folder(spark, "links")).collect()}
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100}


@pytest.mark.parametrize("shard_bytes", [8_000, repeated_passages.SHARD_BYTES])
def test_repeated_passages_equal_brute_force(docs, texts, empty, shard_bytes, monkeypatch):
    monkeypatch.setattr(repeated_passages, "SHARD_BYTES", shard_bytes)
    seen, expected = set(), {}
    for i, text in texts.items():
        words = (text or "").encode().split()
        covered = set()
        for start in range(len(words) - 19):
            window = tuple(words[start:start + 20])
            if window in seen:
                covered.update(range(start, start + 20))
            seen.add(window)
        kept = b" ".join(w for k, w in enumerate(words) if k not in covered)
        expected[i] = (len(words), len(covered), hashlib.sha256(kept).hexdigest())
    assert {r["doc_id"]: tuple(r)[1:] for r in repeated_passages.remove_repeats(docs).collect()} == expected
    assert sum(n for _, n, _ in expected.values()) > 500
    assert repeated_passages.remove_repeats(empty).collect() == []


def test_edit_distance_equals_the_full_table():
    rng = random.Random(2)
    for _ in range(200):
        a, b = ("".join(rng.choice("ab ") for _ in range(rng.randint(1, n))) for n in (70, 90))
        row = [0] * (len(b) + 1)
        for i, x in enumerate(a, 1):
            last, row = row, [i]
            for j, y in enumerate(b, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        assert benchmark_leaks.least_distance(a, b, 100) == min(row)


def test_benchmark_items_are_found_with_few_edits(spark, empty):
    rng = random.Random(4)
    item = sentence(rng, 30)
    harmed = item.replace("5", "#", 2)
    other = sentence(rng, 30)
    docs = spark.createDataFrame([(1, f"x {item.upper()} y"), (2, f"{other} {harmed}"), (3, other), (4, None), (5, item[:len(item) // 2]), (6, item.replace(" ", "\n\n"))], "doc_id long, text string")
    items = spark.createDataFrame([(9, item), (9, item), (8, "too short"), (7, None)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["distance"] for r in benchmark_leaks.find_items(docs, items).collect()}
    assert found == {(1, 9): 0, (2, 9): 2, (6, 9): 0}
    assert {r["doc_id"] for r in benchmark_leaks.drop_leaks(docs, items).collect()} == {3, 4, 5}
    assert benchmark_leaks.find_items(empty, items).collect() == []
    assert benchmark_leaks.find_items(docs, items.limit(0)).collect() == []


def test_items_harmed_anywhere_are_found_with_their_least_distance():
    rng = random.Random(6)
    item = benchmark_leaks.normal(sentence(rng, 30).encode())
    search = benchmark_leaks.ItemSearch([(9, item)])
    assert search.find(item[1:]) == search.find(item[:-1]) == {9: 1}
    budget = len(item) * benchmark_leaks.ERROR_PERCENT // 100
    for _ in range(300):
        harmed = list(item)
        for _ in range(rng.randint(0, budget + 2)):
            place = rng.randrange(len(harmed))
            harmed[place:place + 1] = rng.choice(["", "#", harmed[place] + "#"])
        # Pieces of the item before and after the passage must not hide it.
        text = item[:rng.choice([0, 20, 60])] + "".join(harmed)[rng.choice([0, 0, 3]):] + item[:rng.choice([0, 40])]
        distance = benchmark_leaks.least_distance(item, text, budget)
        assert search.find(text) == ({} if distance is None else {9: distance})


def test_short_items_are_found_unchanged_in_whole_words():
    search = benchmark_leaks.ItemSearch([(1, "who wrote emma?"), (2, "name a red fruit")])
    assert search.find("q: who wrote emma? a: austen. name a red fruit") == {1: 0, 2: 0}
    assert search.find("who wrote emmas? name a red fruitcake, rename a red fruit") == {}


def test_budget_goes_to_siblings_before_ancestors(spark):
    leaves = spark.createDataFrame([("a", "x", 10), ("a", "y", 1000), ("b", "x", 1000), ("c", "x", 5)], "top string, sub string, tokens long")
    weights = {"top": {"a": 0.5, "b": 0.3, "c": 0.2}, "sub": {"x": 0.5, "y": 0.5}}
    plan = {(r["top"], r["sub"]): r["budget"] for r in mixing.budgets(leaves, ["top", "sub"], weights, F.lit(405.0), 1).collect()}
    # c can use 5 of its 81; the other 400 go to a and b as 5 to 3. x of a can use 10, so y has the rest.
    assert plan == pytest.approx({("a", "x"): 10, ("a", "y"): 240, ("b", "x"): 150, ("c", "x"): 5})


def test_mix_meets_its_weights_in_seeded_epochs(spark, empty):
    docs = spark.range(20000).selectExpr("id as doc_id", "'w w w w' as text", "if(id % 10 = 0, 'rare', null) as lang", "'old' as epoch")
    levels = {"lang": F.col("lang")}
    mix = lambda **more: mixing.mix_sources(docs, levels, mixing.word_count(), {"lang": {"rare": 0.3, "": 0.7}}, **more)
    counts = {r["lang"]: r["n"] for r in mix(epochs=3).groupBy("lang").agg(F.count("*").alias("n")).collect()}
    assert counts == {"rare": 6000, None: 14000}
    again = mix(share=0.5)
    assert sorted(r["doc_id"] for r in again.collect()) == sorted(r["doc_id"] for r in mix(share=0.5).collect())
    assert again.groupBy("doc_id").count().where("count > 1").isEmpty()
    assert again.count() == 10000
    assert mixing.mix_documents(empty, 1.0, 2).collect() == []


def test_mix_keeps_unlisted_and_missing_languages(spark):
    langs = ["en", "de", "fr", "es", "pt", "", None]
    rows = [(i, "w " * 50, langs[i % 7], "s") for i in range(70)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert sorted(r["doc_id"] for r in mixing.mix_documents(docs, 1.0, 1).collect()) == list(range(70))


def test_licences_in_another_form(spark, docs, empty):
    mine = MIT.replace("<year> <copyright holders>", "2019 Jane Doe").replace('"', "'").replace(" and ", "  and\n").upper()
    rows = spark.createDataFrame([(1, mine), (2, "Some text.\nReleased under the MIT licence"), (3, "under a tree"), (4, None), (5, MIT[:900])], "doc_id long, text string")
    assert sorted(tuple(r)[:3] for r in licences.find_licences(rows).collect()) == [(1, 0, "MIT"), (2, 2, "MIT")]
    assert licences.find_licences(docs).count() == licences.find_licences(empty).count() == 0


def test_entire_licences_are_known(spark):
    folder = os.path.join(os.path.dirname(licences.__file__), "licence_texts")
    texts = {key: open(os.path.join(folder, f"{key}.txt"), encoding="utf-8").read() for key in LONG_TEXTS}
    bare = BSD_3.replace("BSD 3-Clause License", "").replace("<year> <copyright holders>", "2020, Jane Doe\nAll rights reserved.")
    texts |= {"BSD-3-Clause": re.sub(r"(?m)^\d\. ", "* ", bare), "ISC": ISC.removeprefix("ISC License")}
    rows = spark.createDataFrame(list(enumerate(texts.values())), "doc_id long, text string")
    found = {r["doc_id"]: r["licence"] for r in licences.find_licences(rows).where("line = 0").collect()}
    assert found == dict(enumerate(texts))


def test_quality_is_learnt_from_some_labels_and_holds_for_others(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = quality.quality_scores(spark, folder).join(labels, "doc_id").where("held_out").collect()
    assert sum(r["predicted"] == r["quality"] for r in scored) > 0.93 * len(scored)


def test_quality_scores_odd_texts_and_single_classes(docs, spark, empty):
    labels = spark.createDataFrame([(i, 1) for i in range(30)] + [(None, 0), (3, None)], "doc_id long, quality int")
    network = quality.train_quality(docs, labels)
    assert quality.keep_good(docs, network).count() == docs.count()
    assert quality.keep_good(empty, network).columns == empty.columns
    assert 0 <= quality.ByteNetwork().score([b""])[0] <= 1


def test_quality_of_a_text_depends_on_nothing_beside_it(texts, monkeypatch):
    rng = random.Random(1)
    plain = [(t or "").encode() for t in texts.values()] + [(sentence(rng, 200) * 30).encode(), b"abcdabcd", b"abcdabcd", b"cdab", b"\0" * 40]
    network = quality.ByteNetwork()
    alone = np.concatenate([network.score([t]) for t in plain])
    assert np.allclose(network.score(plain), alone, atol=1e-5)
    assert np.allclose(network.score(plain[::-1])[::-1], alone, atol=1e-5)
    monkeypatch.setattr(quality, "CHUNK", 1000)
    assert np.allclose(network.score(plain), alone, atol=1e-5)


def test_rows_without_an_id_or_with_repeated_ids(spark):
    """Four rows of two texts that differ late, all with the same id or none, and a hidden benchmark item."""
    item = "which river crosses the old town before it meets the northern sea in autumn"
    long = "x " * 300
    for doc_id in (None, 7):
        rows = [(doc_id, long + end) for end in ("a", "a", "b", "b")]
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        found = exact_duplicates.exact_duplicates(docs).collect()
        assert [(r["keep_id"], r["group_size"], r["kept"]) for r in found] == [(doc_id, 2, True)] * 4
    rows = [(None, f"word {i} of some text", "en", "s") for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert 400 < mixing.mix_documents(docs, share=0.5, epochs=1).count() < 600
    docs = spark.createDataFrame([(None, "Intro. " + item + " ok"), (None, "clean"), (3, item), (4, "fine"), (5, "fine")], "doc_id long, text string")
    kept = benchmark_leaks.drop_leaks(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert sorted(r["text"] for r in kept.collect()) == ["clean", "fine", "fine"]


def test_short_items_may_have_edits_too():
    search = benchmark_leaks.ItemSearch([(1, "why does the moon shine"), (2, "sea salt")])
    assert search.find("they ask why does the mon shine at night") == {1: 1}
    assert search.find("a sea salt mill") == {2: 0} and search.find("chelsea salts") == {}


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body><div class="cookie-notice">We use cookies.</div>
<nav><ul><li><a href="/">Home</a></li></ul></nav><article><h1>Fish &amp; chips</h1><script>var a = "</p>";</script>
<p>One <b>bold</b>
 word.<br>Next &lt;line&gt;.<p>An open paragraph.<div class="ad"><p>Buy now.</p></div><form><label>Mail</label><button>Go</button></form></article>
<section class="comments"><p>I disagree with this.</p></section><footer>&copy; Site</footer></body></html>"""


def test_main_text_of_a_page(spark):
    pages = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (3, "", ""), (4, "x", "no <"), (None, "y", "<p>cut &amp; dried</p><a hre")], "page_id long, url string, html string")
    found = {r["page_id"]: (r["text"], r["n_chars"]) for r in main_text.extract_main_text(pages).collect()}
    text = "Fish & chips\n\nOne bold word. Next <line>.\n\nAn open paragraph."
    assert found[1] == (text, len(text))
    assert found[2] == found[3] == ("", 0)
    assert len(found) == 5


def test_field_labels_unseen_layouts():
    field, right, total = main_text.trained_field(), 0, 0
    for parts in labelled_pages(150, seed=1234):
        page, labels = main_text.label_blocks(parts)
        right += sum(a == b for a, b in zip(field.label(page), labels))
        total += len(labels)
    assert right > 0.98 * total


def test_blocks_of_broken_markup():
    assert [b.text for b in blocks("<ul><li>a<li>b</ul></div><table><tr><td>c<td>d</table>e &lt 5 <!-- x")] == ["a", "b", "c", "d", "e < 5"]
    assert blocks("<script>never closed <p>x</p>") == []


def test_blocks_after_icons_and_inside_embedded_elements():
    text = lambda html: [b.text for b in blocks(html)]
    assert text('<p>a <svg class="icon"/> b</p><p>c</p><svg><text>9</text></svg><p>d</p>') == ["a b", "c", "d"]
    assert text("<svg width='1'><path d='M0'/><p>a</p><svg><text>9</text></svg><p>b</p>") == ["a", "b"]
    assert text("<p>If <math><mi>x</mi><annotation>\\x</annotation></math> is <math/> so</p><object data='f'><p>c</p>") == ["If x is so", "c"]
    assert text("<p>a</p><xmp><b>&amp;</b></xmp><p>c</p>") == ["a", "<b>&amp;</b>", "c"]
    assert [b.path for b in blocks("<p><svg/>a</p>")] == [(("p", ()),)]


def test_pipeline_runs_all_stages(spark):
    import corpus_pipeline

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    found = corpus_pipeline.run(spark, folder)
    assert found.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert 0 < found.count() < spark.read.parquet(f"{folder}/documents.parquet").count()
