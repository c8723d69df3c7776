"""Token alignment against a plain version that encodes every whole text and compares byte ranges."""

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from vaultspark.llm import token_alignment
from vaultspark.llm.sparse import SparseRows

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")

#: Made-up texts: runs of blanks, blanks beyond ASCII, other scripts, control characters, strings of special tokens.
TEXTS = [
    "The quiet river walked past the old garden.", "The quiet river walked past the old garden.", "the garden; the river, the stone's edge",
    "  two  blanks   here ", " ", "a", "x ", "\ttabs\t\tand \n\n lines\r\n", "no break  blank 　 wide  em \u0085 next", "été à la plage où ça",
    "<|endoftext|> is text </s> <s> <unk>", "河边的石头 在 花园里", "emoji 🙂🙃 🙂 text 👩‍👩‍👧", "▁ marks ▁blank", "ﬁ ligature ① ½", "nul \x00 byte \x1c sep", "Привет мир как дела", "12345 6,789.01 3-4",
    "word " * 300, None, "",
]


def _groups(text):
    a_tokens, b_tokens = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    a_tokens.encode_special_tokens = True
    byte = token_alignment._byte_of_character()
    a = [(i, bytes(byte[c] for c in a_tokens.id_to_token(i))) for i in a_tokens.encode(" " + text, add_special_tokens=False).ids]
    b = [(i, bytes([int(p[3:5], 16)]) if b_tokens.is_byte(i) else p.replace("▁", " ").encode()) for i in b_tokens.encode(text) for p in [b_tokens.id_to_piece(i)]]
    if not b"".join(t for _, t in a) == b"".join(t for _, t in b) == (" " + text).encode():
        return []
    ends_a, ends_b = (np.cumsum([len(t) for _, t in tokens]).tolist() for tokens in (a, b))
    cuts = sorted(set(ends_a) & set(ends_b))
    place = {end: n for n, end in enumerate(cuts)}
    groups = [([], []) for _ in cuts]
    for side, tokens, ends in ((0, a, ends_a), (1, b, ends_b)):
        for (i, _), end in zip(tokens, ends):
            groups[place[next(c for c in cuts if c >= end)]][side].append(i)
    return groups


def _expected(texts):
    groups = [_groups(t) if t else [] for t in texts]
    links = [Counter((a, b) for x, y in g for a in x for b in y) for g in groups]
    documents = Counter(pair for own in links for pair in own)
    highest = defaultdict(int)
    for (a, _), n in documents.items():
        highest[a] = max(highest[a], n)
    for g, own in zip(groups, links):
        written = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in g)
        best = sum(n for pair, n in own.items() if documents[pair] == highest[pair[0]])
        yield (
            sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g), sum(own.values()), best,
            sum(n * documents[pair] for pair, n in own.items()), hashlib.sha256(written.encode()).hexdigest() if g else "",
        )


def test_alignment_equals_whole_texts_encoded_one_by_one(spark, monkeypatch):
    rows = [(i if i else None, t, "own") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_a string").repartition(3)
    got = {r[0]: tuple(r[1:]) for r in token_alignment.alignment_counts(docs, *FILES).collect()}
    expected = list(_expected(TEXTS))
    assert len(got) == len(TEXTS)
    for (i, text, _), row in zip(rows, expected):
        assert got[i] == row, text
    assert sum(row[0] == 0 for row in expected) >= 3  # null, empty and a text that the second tokenizer alters


def test_alignment_of_an_empty_table(spark):
    assert token_alignment.alignment_counts(spark.createDataFrame([], "doc_id string, text string"), *FILES).collect() == []


def test_sparse_product_equals_dense():
    rng = np.random.default_rng(3)
    left, right = rng.integers(0, 2, (7, 5)), rng.integers(0, 2, (5, 6))
    left[2] = right[4] = 0
    product = SparseRows.of_places(*np.nonzero(left), 7).times(SparseRows.of_places(*np.nonzero(right), 5), 6)
    dense = np.zeros((7, 6), int)
    dense[product.row_of_each(), product.columns] = product.values
    assert (dense == left @ right).all()
