import collections
import os
import random

import pytest

from pressbox.llm.alignment import aligned_tokens
from pressbox.llm.token_counts import byte_symbols

PATHS = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
COLUMNS = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]

# Made up for the test: white space, control strings and characters that either side treats specially.
ODD = [None, "", " ", "  ", "a", "▁x y", " a b", "a  b", "a b ", "a b\n", "\0 a\0 b", "<|endoftext|> <s> </s> x", "  a  b", "\x1c a",
       "日本語 テキスト", "a​ b", "👍🏽 ok", "\t\tx", "<0x41> x", "﻿x", "\u0085 x", "x\r\n y", "word " * 3000]
SIGNS = [" ", "  ", "a", "the", "ß", "\n", "\t", "é", "\0", "▁", " ", "日本", "'s", "1", "23", "!", "?!", "<s>", "Ω", "ing", "\x1d", "𝔸"]


def expected(texts):
    """Tokens of whole texts by both libraries, cut at common ends by a plain loop."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    left, right = Tokenizer.from_file(PATHS[0]), SentencePieceProcessor(model_file=PATHS[1])
    left.encode_special_tokens = True
    of_symbol = {c: b for b, c in byte_symbols().items()}
    left_bytes = lambda i: bytes(of_symbol[c] for c in left.id_to_token(i))
    right_bytes = lambda i: bytes([int(right.id_to_piece(i)[3:5], 16)]) if right.is_byte(i) else right.id_to_piece(i).replace("▁", " ").encode()
    documents, counts = [], collections.Counter()
    for text in texts:
        groups = []
        a = [(i, left_bytes(i)) for i in left.encode(" " + text, add_special_tokens=False).ids] if text else []
        b = [(i, right_bytes(i)) for i in right.encode(text)] if text else []
        if text and b"".join(x for _, x in a) == b"".join(x for _, x in b) == (" " + text).encode():
            while a:
                group, sizes = ([], []), [0, 0]
                while not sizes[0] or sizes[0] != sizes[1]:
                    side = int(sizes[1] < sizes[0])
                    token, data = (a, b)[side].pop(0)
                    group[side].append(token)
                    sizes[side] += len(data)
                groups.append(group)
        documents.append(groups)
        counts.update({(x, y) for u, v in groups for x in u for y in v})
    highest = collections.Counter()
    for (x, _), n in counts.items():
        highest[x] = max(highest[x], n)
    for groups in documents:
        links = [(x, y) for u, v in groups for x in u for y in v]
        yield (sum(len(u) for u, _ in groups), sum(len(v) for _, v in groups), len(groups), len(links),
               sum(counts[link] == highest[link[0]] for link in links), sum(counts[link] for link in links),
               ";".join(",".join(map(str, u)) + "|" + ",".join(map(str, v)) for u, v in groups))


@pytest.mark.parametrize("pairs_at_once", [6_000_000, 300])
def test_alignment_equals_a_plain_loop_over_whole_texts(spark, pairs_at_once):
    draw = random.Random(5)
    texts = ODD + ["".join(draw.choices(SIGNS, k=draw.randint(1, 14))) for _ in range(400)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, a string").repartition(4)
    found = aligned_tokens(docs, *PATHS, pairs_at_once=pairs_at_once)
    assert found.columns == COLUMNS
    assert [tuple(r)[1:] for r in sorted(found.collect())] == list(expected(texts))


def test_alignment_of_repeated_rows_null_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "same text"), (1, "same text"), (1, "same text")], "doc_id long, text string")
    rows = aligned_tokens(docs, *PATHS).collect()
    assert len(rows) == 3 and len({tuple(r)[1:] for r in rows}) == 1
    assert rows[0].count_sum == 3 * rows[0].n_links
    assert aligned_tokens(docs.limit(0), *PATHS).collect() == []
