"""Training-data operators against brute force, libraries and round trips, on small and odd rows."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from pressbox.llm.chat import conversation_digests, escaped, format_conversations, unescaped
from pressbox.llm.embeddings import embedding_links
from pressbox.llm.packing import WordEncoder, pack_documents, sending_curves
from pressbox.llm.piece_lattice import encode_pieces
from pressbox.llm.preference import PREFERENCES, fit_ranking, quality_scores
from pressbox.llm.quality_rules import keep_good_documents, quality_rules
from pressbox.llm.sampling import id_remainder, labelled_documents
from pressbox.llm.shards import balanced_shards
from pressbox.llm.simhash import keep_one_of_each, simhash_components
from pressbox.llm.token_counts import token_counts
from pressbox.llm.toxicity import ToxicityModel, keep_clean_documents, toxicity_scores

# Made-up texts: empty, blank, repeated, very long, with odd characters and template marks.
TEXTS = [None, "", " ", "a", "a  b   c\n\td ", "Don't   stop\r\nnow", "x y z x y z x y z w", "line one\nline one\n\nline two\n",
         "<|endoftext|> and <|endoftext|>\n ok", "日本語 naïve É ½ 🙂\xa0 \xa0x", "word " * 20_000, "same text here", "same text here",
         "The the THE #*$ %&| <>", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaa"]
WORD = r"[^\x20\x09-\x0D]+"


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 4 == 0 else f"s{i % 3}", "clash", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, id string, _text int").repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id bigint, text string, source string")


def test_token_counts_equal_the_library(docs, empty):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    found = {r.doc_id: r for r in token_counts(docs, tokenizer("byte_bpe_50k.json")).collect()}
    for i, text in enumerate(TEXTS):
        want = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (found[i].n_tokens, found[i].n_bytes, found[i].over_limit) == (want, len((text or "").encode()), want > 512)
    assert token_counts(empty, tokenizer("byte_bpe_50k.json")).count() == 0


def test_token_counts_with_control_characters_equal_the_library(spark):
    from tokenizers import Tokenizer

    draw, signs = random.Random(3), ["\0", "\x01", " ", "abc", "x", "\x1f", "\n", "é"]
    texts = ["x \0abc", "abc", "\0abc", " abc"] + ["".join(draw.choices(signs, k=6)) for _ in range(500)]
    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").coalesce(1)
    found = {r.doc_id: r.n_tokens for r in token_counts(frame, tokenizer("byte_bpe_50k.json")).collect()}
    assert found == {i: len(library.encode(t, add_special_tokens=False).ids) for i, t in enumerate(texts)}


def test_pieces_equal_the_library_and_decode(docs):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    for r in encode_pieces(docs, tokenizer("piece_bpe_32k.model")).collect():
        assert r.pieces == library.encode(TEXTS[r.doc_id] or "") and r.round_trip and r.n_pieces == len(r.pieces)


def test_words_encoded_together_equal_whole_texts():
    # Made-up texts with control signs, marks that combine, and a special token's string.
    texts = ["a\x01b \x01 c", "e\u0301 \u0301x <|startoftext|>y don't'S \x01", "", " \n ", "ΑΣ ΑΣ. İx\u00a0\u2003a", "word " * 5000]
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    with open(tokenizer("word_bpe_49k.json"), encoding="utf-8") as file:
        found = WordEncoder(file.read(), 2).encode([t.encode() for t in texts])
    assert [np.frombuffer(f, "<u2").tolist() for f in found] == [[*library.encode(t, add_special_tokens=False).ids, 2] for t in texts]


@pytest.mark.parametrize("proportions", [None, {"s0": 3.0, "s1": 1.0}])
def test_packing_holds_every_token_once(docs, empty, proportions):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    rows = pack_documents(docs, tokenizer("word_bpe_49k.json"), 2, 512, proportions).toPandas()
    for doc_id, pieces in rows.sort_values("start").groupby("doc_id"):
        ids = np.concatenate([np.frombuffer(b, "<u4") for b in pieces.ids]).tolist()
        assert ids == library.encode(TEXTS[doc_id] or "", add_special_tokens=False).ids + [2]
        assert set(pieces.doc_tokens) == {len(ids)} and list(pieces.start) == list(np.cumsum(pieces.length) - pieces.length)
    assert rows.doc_id.nunique() == len(TEXTS)
    rows = rows.sort_values(["sequence_id", "offset"])
    assert list(rows.sequence_id * 512 + rows.offset) == list(np.cumsum(rows.length) - rows.length)
    assert (rows.offset + rows.length).max() <= 512
    assert pack_documents(empty, tokenizer("word_bpe_49k.json"), 2).count() == 0


def test_plain_words_equal_the_library():
    """Made-up words of letters and closing signs, and words of the given kind with other signs between them."""
    import random

    random.seed(5)
    with open(tokenizer("word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = WordEncoder(file.read(), 2)
    letters = ["th", "ing", "er", "s", "t", "a", "e", "qu", "z", "on", "ation", "X", "I", "re", "ll", "m", "d", "v", "oo", "est"]
    words = {"".join(random.choices(letters, k=random.randint(1, 7))) + "".join(random.choices(".,;:!?", k=random.choice([0, 0, 1, 3]))) for _ in range(30_000)}
    words |= {"a'b", "it's.", "...", "x1,", "é.", "a.b.", "\x01a"}
    assert encoder.plain is not None
    encoder.learn([w.encode() for w in words])
    for word, found in zip(words, encoder.tokenizer.encode_batch(list(words), add_special_tokens=False)):
        assert np.frombuffer(encoder.known[word.encode()], encoder.kind).tolist() == found.ids, word


def test_windows_mirror_the_sources(spark):
    """With a hundred sources, every source keeps its share up to any window, and documents stay whole."""
    rows = [(i, "word " * 99, "large" if i % 2 else f"s{i // 2 % 99}") for i in range(1980)]
    packed = pack_documents(spark.createDataFrame(rows, "doc_id bigint, text string, source string"), tokenizer("word_bpe_49k.json"), 2, 1050).toPandas()
    packed["source"] = packed.doc_id.map({i: s for i, _, s in rows})
    sent = packed.pivot_table(index="sequence_id", columns="source", values="length", aggfunc="sum", fill_value=0).cumsum()
    share = sent.iloc[-1] / sent.iloc[-1].sum()
    due = np.outer((sent.index + 1) * 1050, share)
    # A source is never more than a document or so ahead or behind; the large one may gather the others' differences.
    assert sent.shape == (189, 100) and np.abs(sent - due).drop(columns="large").max(axis=None) <= 220
    assert np.abs(sent - due).large.max() <= 1000 and packed.groupby("doc_id").size().max() == 2


def test_proportions_hold_until_a_source_runs_dry(spark):
    rows = [(i, "word " * (9 + i % 5), ["a", "b", "c"][i % 3]) for i in range(3000)]
    packed = pack_documents(spark.createDataFrame(rows, "doc_id bigint, text string, source string"), tokenizer("word_bpe_49k.json"), 2, 600,
                            {"a": 3, "b": 1, "not there": 5}).toPandas()
    early = packed[packed.sequence_id < 30].groupby(packed.doc_id % 3).length.sum() / (30 * 600)
    assert np.allclose(early, [0.5, 1 / 6, 1 / 3], atol=0.01)


def test_sending_curves_equal_a_plain_round_robin():
    totals, weights, clock = [70, 500, 200, 0], [5.0, 3.0, 2.0, 4.0], 0.0
    sent = np.zeros(4)
    curves = sending_curves(totals, weights)
    assert curves[3] == []
    while (sent < totals).any():  # a hundredth of a token at a time, shared among queues that still hold some
        left = sent < totals
        for queue in np.flatnonzero(left):
            tokens, begun, pace = [c for c in curves[queue] if c[0] <= sent[queue] + 1e-9][-1]
            assert abs(begun + (sent[queue] - tokens) * pace - clock) < 0.2
        step = np.where(left, weights, 0) / np.array(weights)[left].sum() * 0.01
        sent, clock = np.minimum(sent + step, totals), clock + 0.01


# Made-up chat turns that hold template marks and escapes.
TURNS = [(1, 0, "system", "be \\b kind <|"), (1, 1, "user", "<|end|>\n<|turn|>x"), (1, 2, "assistant", None), (1, 3, None, "é\\"),
         (1, 3, "assistant", "a<"), (2, 0, "assistant", "|x </s>[INST]"), (None, None, "us\ner", "?"), (3, 0, "system", "only")]
TURNS += [(4, 0, "system", "rules of this chat")] + [(4, i, "assistant" if i % 2 == 0 else "user", f"w{i} " * (i * 3 % 40)) for i in range(1, 60)]


def test_conversations_read_back(spark):
    frame = spark.createDataFrame(TURNS, "conv_id bigint, turn bigint, role string, text string")
    windows = format_conversations(frame, 120, 30).cache()
    longest = {r.conv_id: r.n for r in windows.groupBy("conv_id").count().withColumnRenamed("count", "n").collect()}
    assert longest[4] > 10 and longest[1] == 1
    assert all(w.formatted.startswith("<|turn|>system\nrules") for w in windows.where("conv_id = 4").collect())
    found = {r.conv_id: r for r in conversation_digests(windows).collect()}
    assert found.keys() == {t[0] for t in TURNS}
    for conv, r in found.items():
        turns = sorted((t[1] or 0, t[2] or "", t[3] or "") for t in TURNS if t[0] == conv)
        learned = "".join(t for _, role, t in turns if role == "assistant")
        spoken = "".join(f"{role}\n{text}\n" for _, role, text in turns)
        assert (r.n_turns, r.turns_sha256) == (len(turns), hashlib.sha256(spoken.encode()).hexdigest())
        assert (r.loss_chars, r.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_windows_are_filled_to_the_budget(spark):
    # Made-up turns of so many words; each takes four more tokens for its marks.
    sizes = {1: [500, 500], 2: [1000, 1040], 3: [1000, 1041], 4: [2040, 100, 100, 1900, 10], None: [900, 900, 200]}
    rows = [(c, i, "assistant" if i % 2 else "user", "w " * n) for c, turns in sizes.items() for i, n in enumerate(turns)]
    found = {}
    for r in format_conversations(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")).collect():
        found.setdefault(r.conv_id, {})[r.window] = (r.formatted.count("<|turn|>") - r.repeated_turns, r.repeated_turns)
    assert found == {1: {0: (2, 0)}, 2: {0: (2, 0)}, 3: {0: (1, 0), 1: (1, 0)}, 4: {0: (1, 0), 1: (2, 0), 2: (2, 1)}, None: {0: (3, 0)}}


def test_escapes_are_reversible(spark):
    from itertools import product

    texts = ["".join(p) for p in product(["\\", "<|", "b", "0", "</s>", "<"], repeat=4)]
    frame = spark.createDataFrame([(t,) for t in texts], "t string")
    assert frame.where(unescaped(escaped(frame.t)) != frame.t).count() == 0
    assert frame.where(escaped(frame.t).contains("<|") | escaped(frame.t).contains("</s>")).count() == 0


def reachable(links, count):
    roots = list(range(count))
    for _ in range(count):
        for a, b in links:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


@pytest.mark.parametrize("rank", [4, 16])
def test_embedding_links_in_few_directions(spark, rank):
    # Made-up vectors of 64 dimensions whose differences lie in a few of them.
    draw = np.random.default_rng(rank)
    points = np.repeat(draw.normal(size=(250, rank)), 8, axis=0)
    points = (points + draw.normal(size=points.shape) * 0.2) @ np.linalg.qr(draw.normal(size=(64, rank)))[0].T
    unit = points / np.linalg.norm(points, axis=1)[:, None]
    frame = spark.createDataFrame(list(enumerate(points.tolist())), "vec_id bigint, embedding array<double>")
    rows = {r.vec_id: r for r in embedding_links(frame).collect()}
    linked = unit @ unit.T >= 0.95
    roots = np.arange(len(unit))
    while (roots != (least := np.where(linked, roots, len(unit)).min(axis=1))).any():
        roots = least
    assert [rows[i].n_links for i in range(len(unit))] == (linked.sum(axis=1) - 1).tolist()
    assert [rows[i].component_id for i in range(len(unit))] == roots.tolist()


def test_embedding_links_equal_brute_force(spark):
    draw = np.random.default_rng(5)
    centre = draw.normal(size=(40, 16))
    vectors = [(centre[i % 40] + draw.normal(size=16) * 0.08).tolist() for i in range(300)]
    vectors += [vectors[0], vectors[0], None, [], [0.0] * 16, [0.0] * 16, [float("nan")] * 16, [None] * 16, [x * 7 for x in vectors[3]]]
    frame = spark.createDataFrame(list(enumerate(vectors)), "vec_id bigint, embedding array<double>")
    rows = {r.vec_id: r for r in embedding_links(frame).collect()}
    usable = {i for i, v in enumerate(vectors) if v and all(x is not None and x == x for x in v) and any(v)}
    unit = {i: np.array(vectors[i]) / np.linalg.norm(vectors[i]) for i in usable}
    links = [(a, b) for a in usable for b in usable if a < b and unit[a] @ unit[b] >= 0.95]
    counts, roots = Counter(x for pair in links for x in pair), reachable(links, len(vectors))
    assert len(links) > 300
    for i in range(len(vectors)):
        assert (rows[i].n_links, rows[i].component_id, rows[i].kept) == (counts[i], roots[i], roots[i] == i)


def test_vectors_without_an_id_link_with_nothing(spark):
    rows = [(None, [1.0, 0.0], "x"), (1, [1.0, 0.0], "x"), (2, [1.0, 0.1], "x"), (None, None, "x")]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, node string")
    found = sorted(map(tuple, embedding_links(frame).collect()), key=str)
    assert found == [(1, 1, 1, True), (2, 1, 1, False), (None, 0, None, True), (None, 0, None, True)]
    assert embedding_links(frame.limit(0)).collect() == []


def surface(text):
    words, seen, repeated = re.findall(WORD, text or ""), set(), 0
    for line in (text or "").split("\n"):
        if re.search(WORD, line):
            repeated += line in seen
            seen.add(line)
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    covered = {j for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeated, len(covered)


def test_quality_rules(spark, docs, empty):
    trusted = spark.createDataFrame([("plain words about the news of the day",)], "text string")
    for r in quality_rules(docs, trusted).collect():
        found = surface(TEXTS[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == found
        assert r.base_failed == (found[0] < 10 or 100 * found[4] > 20 * found[0])
        assert not (r.base_failed and r.kept)
    kept = keep_good_documents(docs, trusted, -100.0)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in quality_rules(docs, trusted, -100.0).collect() if r.kept}
    assert quality_rules(empty, trusted).count() == 0


def fingerprint(text):
    import xxhash

    words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_brute_force(spark, docs, data_root, empty):
    sample = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    texts = [r.text for r in sample.orderBy("doc_id").collect()] + TEXTS
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    prints = [fingerprint(t) for t in texts]
    links = [(a, b) for a in range(len(texts)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 2]
    roots = reachable(links, len(texts))
    for r in simhash_components(frame).collect():
        assert (r.fingerprint, r.component_id) == (f"{prints[r.doc_id]:016x}", roots[r.doc_id])
    kept = keep_one_of_each(docs.union(docs))
    assert kept.columns == docs.columns
    own = reachable([(a, b) for a in range(len(TEXTS)) for b in range(a) if (fingerprint(TEXTS[a]) ^ fingerprint(TEXTS[b])).bit_count() <= 2], len(TEXTS))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(own))
    assert simhash_components(empty).count() == 0


def test_one_document_of_each_group_without_usable_ids(spark):
    # Made-up documents: null ids, one id with two texts, and a text that is a copy of another's.
    first, second, third, fourth = ("".join(f"{w}{i} " for i in range(30)) for w in ("red", "blue", "green", "grey"))
    rows = [(None, first), (None, first), (None, second), (7, second), (5, third), (5, fourth), (6, third), (6, fourth), (5, third)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    kept = sorted((r.text, r.doc_id) for r in keep_one_of_each(frame).collect())
    assert kept == sorted([(first, None), (second, 7), (third, 5), (fourth, 5)])
    groups = {(r.doc_id, r.component_id) for r in simhash_components(frame).collect()}
    assert groups == {(None, None), (None, 7), (7, 7), (5, 5), (6, 5)}


def test_near_fingerprints_find_every_pair(spark):
    from pressbox.llm.simhash import near_fingerprints

    draw = np.random.default_rng(9)
    base = draw.integers(0, 1 << 63, 60).tolist()
    prints = {b ^ flip for b in base for flip in (0, 1 << int(draw.integers(63)), (1 << int(draw.integers(31))) | (1 << int(draw.integers(32, 63))), 1 << 31 | 3)}
    prints = sorted(prints)
    frame = spark.createDataFrame([(p, i) for i, p in enumerate(prints)], "fingerprint bigint, node bigint")
    want = {(a, b) for a in range(len(prints)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 2}
    assert {(r.a, r.b) for r in near_fingerprints(frame).collect()} == want


def test_shards_are_contiguous_and_even(spark, docs):
    rows = spark.range(0, 3000, 1, 7).selectExpr("id as doc_id", "repeat('x', int(id % 50)) as text")
    table = balanced_shards(rows).toPandas()
    sizes = table.groupby("shard")["size"].sum()
    assert len(sizes) == 16 and sizes.max() - sizes.min() <= 2 * 50
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in table.groupby("shard"))
    assert list(table.sort_values(["shard", "slot"]).doc_id) == list(range(3000))
    for r in balanced_shards(docs).collect():
        data = (TEXTS[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 1, zlib.crc32(data))


@pytest.mark.parametrize("label,folds,fold,threshold,least", [("toxic", 5, 0, 0.5, 0.95), ("quality", 4, 2, 0.7, 0.97)])
def test_classifiers_on_held_out_labels(spark, data_root, label, folds, fold, threshold, least):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    sample = labelled_documents(docs, labels, label, 10_000, folds, fold)
    scores = toxicity_scores(docs, ToxicityModel(sample)) if label == "toxic" else quality_scores(docs, sample)
    table = scores.join(labels.where(id_remainder("doc_id", folds) == fold), "doc_id").toPandas()
    assert table.score.between(0, 1).all()
    assert ((table.score >= threshold) == (table[label] == 1)).mean() >= least


def test_classifiers_without_labels(spark, docs):
    none = spark.createDataFrame([], "text string, label int")
    assert {r.score for r in toxicity_scores(docs, ToxicityModel(none)).collect()} == {0.0}
    assert {r.score for r in quality_scores(docs, none).collect()} == {0.5}
    assert keep_clean_documents(docs, ToxicityModel(none)).count() == len(TEXTS)


def test_quality_learns_from_every_label(spark):
    """Texts made up for the test; a fit on fewer pairs than there are would give other weights."""
    draw = np.random.default_rng(11)
    x = draw.random((300, 4))
    labels = (x @ [3.0, -2.0, 1.0, 0.0] + draw.normal(0, 0.8, 300) > 1).astype(int)
    rows = spark.createDataFrame([(v.tolist(), int(n)) for v, n in zip(x, labels)], "x array<double>, label int")
    weights, threshold = fit_ranking(rows)
    differences = (x[labels == 1][:, None] - x[labels == 0][None]).reshape(-1, 4)
    chance = 1 / (1 + np.exp(differences @ weights))
    slope = weights - PREFERENCES * (differences * chance[:, None]).mean(axis=0)
    assert np.abs(slope).max() < 1e-3 * PREFERENCES
    assert (x @ weights < threshold).sum() == (labels == 0).sum()
