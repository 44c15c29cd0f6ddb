"""Conversation repair, packing and Merkle trees against brute force on small rows.

All chat turns and documents here are made up for the tests.
"""

from __future__ import annotations

import heapq
import random
import re
import unicodedata
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from fleetsync.llm import conversations, merkle, packing
from fleetsync.llm.conversations import BLANK, DUPLICATE, TRUNCATED
from fleetsync.llm.words import PLAIN_WORD, TextEncoder, tokenizer_path
from fleetsync.session import new_work_folder

DOCS = "doc_id long, text string, lang string, source string, n_chars long, place long, part string, ids string"


# -- tokens ----------------------------------------------------------------


def test_plain_signs_change_by_lower_casing_alone():
    for sign in filter(PLAIN_WORD.fullmatch, map(chr, range(0x300))):
        assert unicodedata.normalize("NFC", sign) == sign and len(sign.lower()) == 1


def test_encoder_is_exact_for_odd_words():
    words = ["İstanbul", "ΣΑΣ", "ǅ", "ŉ", "I'LL", "don't've", "a b", "x\u0085y", "é", "ﬁ", "½³²", "×÷ª", "<|endoftext|>", "A<|startoftext|>b",
             "5́", "中文字", "a" * 400, "''s's", "K", "힣", "日2本", "…", "ÀÉÿŸ", "\x00", "\x1c"]
    rng = random.Random(5)
    texts = [" ".join(rng.choice(words) + rng.choice(["", "1", ".", "É", "'s"]) for _ in range(rng.randint(0, 60))) for _ in range(300)]
    encoder = TextEncoder(tokenizer_path("word_bpe_49k.json"), remembered=200)
    assert encoder.pieces
    expected = [e.ids for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    for a in range(0, 300, 50):
        part = [t.encode() for t in texts[a:a + 50]]
        assert [i for ids, _ in encoder.encode(part) for i in ids.tolist()] == [i for ids in expected[a:a + 50] for i in ids]
        assert encoder.count(part).tolist() == [len(ids) for ids in expected[a:a + 50]]


# -- conversations -----------------------------------------------------------


def cheapest(letters, found):
    """All edits in order of cost and audit, until one gives a proper conversation."""
    heap, best = [(0, "", 0, "")], None
    while heap:
        cost, audit, i, said = heapq.heappop(heap)
        if best and cost > best[0]:
            return best
        if i == len(letters) and re.fullmatch(r"(s?(ua)+)?", said):
            best = min(best, (cost, audit)) if best else (cost, audit)
        able = [(2, "I", i, x) for x in "ua"] if len(said) <= len(letters) + 4 else []
        if i < len(letters):
            able.append((3, "D", i + 1, ""))
            if found[i] not in (BLANK, DUPLICATE):
                cut = found[i] == TRUNCATED
                able += [(2 + cut, "R", i + 1, x) for x in "ua"] + [(cut, "K", i + 1, letters[i])]
        for price, edit, j, x in able:
            if re.fullmatch(r"(s?(ua)*u?)?", said + x):
                heapq.heappush(heap, (cost + price, audit + edit, j, said + x))
    return best


def test_search_finds_the_cheapest_and_first_edits():
    rng = random.Random(1)
    for _ in range(700):
        letters = [rng.choice("uuuaaas ") for _ in range(rng.randint(0, 6))]
        found = [rng.choice([None] * 5 + [BLANK, DUPLICATE, TRUNCATED]) for _ in letters]
        assert conversations.best_edits(letters, found) == cheapest(letters, found)


def test_search_ends_soon_on_a_long_conversation_with_random_roles():
    rng = random.Random(2)
    letters = [rng.choice("uas ") for _ in range(5000)]
    cost, audit = conversations.best_edits(letters, [None] * 5000)
    repaired = conversations.apply_edits([(x, ".") for x in letters], audit)
    assert re.fullmatch(r"(s?(ua)+)?", "".join(role[0] for role, _ in repaired))
    assert cost == sum(conversations.COSTS[edit] for edit in audit)


def test_repair_of_odd_conversations(spark):
    rows = [
        (1, [(0, "user", "Hi."), (1, "assistant", "Yes?")]),
        (2, [(1, "assistant", "Second."), (0, "user", "First.")]),
        (3, []),
        (4, None),
        (5, [(None, None, None), (7, "user", "Same."), (7, "user", "Same."), (9, "", "x")]),
        (None, [(3, "system", "Be kind."), (4, "user", "no end")]),
        (1, [(0, "assistant", " \t")]),
    ]
    found = conversations.repair_conversations(spark.createDataFrame(rows, f"conv_id long, turns {conversations.TURNS}")).collect()
    by_id = {(r["conv_id"], r["cost"]): r for r in found}
    assert len(found) == len(rows)
    assert by_id[1, 0]["audit"] == "KK" and by_id[2, 0]["repaired"] == [("user", "First."), ("assistant", "Second.")]
    for empty in (3, 4):
        assert by_id[empty, 0].asDict() == {"conv_id": empty, "gaps": 0, "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0, "cost": 0, "audit": "", "repaired": []}
    odd = next(r for r in found if r["conv_id"] == 5)
    assert (odd["gaps"], odd["blank"], odd["duplicate"], odd["truncated"], odd["illegal"]) == (1, 1, 1, 1, 3)
    assert (odd["cost"], odd["audit"]) == (3 + 3 + 2 + 1, "DKDR")
    assert by_id[None, 3]["repaired"][-1] == ("assistant", "")
    assert by_id[1, 3]["audit"] == "D"


# -- packing -----------------------------------------------------------------


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(4)
    texts = [None, "", " ", "word"] + [" ".join(rng.choice(["sol", "Río,", "the", "x-9"]) for _ in range(rng.choice([3, 40, 900]))) for _ in range(50)]
    texts += ["long " * 9000, "same", "same"]
    rows = [(i if i != 5 else None, t, [None, "de", "en", "Ωx"][i % 4], None if i % 5 else "s", None if i % 7 == 0 else i, 1, "p", "q") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[7:9], DOCS).repartition(6)


def test_packing_gives_back_every_document_and_pads_nothing(spark, docs):
    path = tokenizer_path("word_bpe_49k.json")
    encode = TextEncoder(path).tokenizer.encode
    pieces = packing.pack_documents(docs, new_work_folder(spark, "packing"), path, length=64)
    rows = pieces.collect()
    held = packing.sequences(pieces).collect()
    total = sum(r["length"] for r in rows)
    sizes = [len(s["ids"]) // 4 for s in sorted(held, key=lambda s: s["sequence_id"])]
    assert sizes[:total // 64] == [64] * (total // 64)
    assert all(n & (n - 1) == 0 for n in sizes) and sum(sizes) == total
    assert [s["sequence_id"] for s in sorted(held, key=lambda s: s["sequence_id"])] == list(range(len(held)))
    for s in held:
        place = 0
        for piece in s["boundaries"]:
            assert piece["offset"] == place
            place += piece["length"]
        assert place * 4 == len(s["ids"])
    documents, found = {}, {}
    for d in docs.collect():
        ids = encode(d["text"] or "", add_special_tokens=False).ids + [1]
        documents.setdefault(d["doc_id"], []).append(b"".join(i.to_bytes(4, "little") for i in ids))
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        mine = found.setdefault(r["doc_id"], [])
        if r["start"] == 0:
            mine.append(b"")
        mine[-1] += bytes(r["ids"])
        assert len(mine[-1]) // 4 == r["start"] + r["length"]
    assert {k: sorted(v) for k, v in found.items()} == {k: sorted(v) for k, v in documents.items()}


def test_packing_of_an_empty_table(spark, docs):
    pieces = packing.pack_documents(docs.limit(0), new_work_folder(spark, "packing"), tokenizer_path("word_bpe_49k.json"))
    assert pieces.count() == 0 and packing.sequences(pieces).count() == 0


# -- Merkle tree -------------------------------------------------------------


def joined(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_root(nodes):
    while len(nodes) > 1:
        nodes = [joined(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0]


@pytest.mark.parametrize("block_levels", [1, 2, 10])
def test_versions_equal_trees_built_anew(spark, docs, block_levels):
    leaf = merkle.digest_of("doc_id", "text", "n_chars")
    rows = docs.select("doc_id", "lang", leaf.alias("leaf"), F.when(F.col("n_chars") % 3 == 0, F.sha2("text", 256)).otherwise(leaf).alias("now"), "part")
    found = merkle.row_versions(rows, new_work_folder(spark, "merkle"), block_levels).collect()

    groups = {}
    for r in rows.collect():
        groups.setdefault(r["lang"], []).append((r["doc_id"] is not None, r["doc_id"] or 0, r["leaf"], r["now"]))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    leaves = {name: [leaf for _, _, leaf, _ in sorted(groups[name])] for name in names}
    subroots = {name: plain_root(leaves[name]) for name in names}
    root = plain_root(list(subroots.values()))
    expected = []
    for name in names:
        for i, (known, doc_id, leaf, now) in enumerate(sorted(groups[name])):
            changed = leaves[name][:i] + [now] + leaves[name][i + 1:]
            version = plain_root([plain_root(changed) if n == name else subroots[n] for n in names])
            expected.append((doc_id if known else -1, leaf, subroots[name], root, version))
            assert (version == root) == (leaf == now)
    assert sorted((-1 if r["doc_id"] is None else r["doc_id"], r["leaf"], r["subroot"], r["root"], r["version_root"]) for r in found) == sorted(expected)
    assert all(bool(r["copied"]) == (r["version_root"] != r["root"]) for r in found)


def test_lone_and_missing_rows(spark, docs):
    rows = docs.select("doc_id", F.lit("en").alias("lang"), merkle.digest_of("text").alias("leaf")).withColumn("now", F.col("leaf"))
    lone = merkle.row_versions(rows.where("doc_id = 3"), new_work_folder(spark, "merkle")).collect()
    assert [(r["leaf"], r["siblings"]) for r in lone] == [(joined("4:word"), "")]
    assert lone[0]["leaf"] == lone[0]["subroot"] == lone[0]["root"] == lone[0]["version_root"]
    assert merkle.row_versions(rows.limit(0), new_work_folder(spark, "merkle")).count() == 0
