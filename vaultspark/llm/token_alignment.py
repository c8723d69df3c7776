"""Which tokens of two tokenizers cover the same text, and how often each pair does so in the corpus.

A byte-level BPE vocabulary (A) and a sentence-piece model (B) cut the same
bytes in two ways.  Where both end a token at the same byte, a *group* ends;
the tokens of a group are linked.  Both are worked out with sparse matrices:
tokens by bytes, multiplied for A and B, give the tokens that overlap, and
from these the groups; tokens by groups, multiplied, give the links.

Both tokenizers start a new token at a space that follows a letter, so every
text is cut there into *chunks*, and each distinct chunk is encoded and
aligned once per block of texts.  How many documents link a pair of ids is
counted over the whole corpus; the counts then return to the blocks that
hold the pair, so no task needs them all.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vaultspark.llm.batches import whole_groups
from vaultspark.llm.sparse import SparseRows
from vaultspark.llm.words import prefix_sums, span_hashes, text_slices
from vaultspark.session import join_path, new_workspace

#: Bytes of text whose chunks are encoded together, about; a longer text is a block of its own.
BLOCK_BYTES = 1 << 24
#: Chunks encoded and aligned in one go.
ENCODED_AT_ONCE = 20_000

_VALUES = np.random.default_rng(17).integers(1, 2**63, 256, dtype=np.uint64)
_STORED = "block string, place bigint, id {kind}, counts array<bigint>, groups_sha256 string, links binary, pair bigint, documents bigint"


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write each byte as one printable character: itself where it is printable, else the next free one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenizerPair:
    """Both tokenizers, with the bytes that each id stands for."""

    def __init__(self, byte_level_file: str, piece_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a = Tokenizer.from_file(byte_level_file)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        byte = _byte_of_character()
        entries = self.a.get_vocab()
        self.bytes_a = [b""] * (max(entries.values()) + 1)
        for entry, i in entries.items():
            self.bytes_a[i] = bytes(byte[c] for c in entry) if all(c in byte for c in entry) else entry.encode()
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        #: Whether no piece of B reaches over a space that follows another character.
        self.cuts_at_spaces = not any(re.search("[^▁]▁", p) for p in pieces)

    def encode(self, chunks: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of A and B for texts that each start with a space; B adds that space itself."""
        return [e.ids for e in self.a.encode_batch_fast(chunks, add_special_tokens=False)], self.b.encode([c[1:] for c in chunks], num_threads=1)


@lru_cache(maxsize=1)
def tokenizer_pair(byte_level_file: str, piece_file: str) -> TokenizerPair:
    """One pair for each Python worker, loaded at its first block."""
    return TokenizerPair(byte_level_file, piece_file)


def align(size_a: np.ndarray, size_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, SparseRows]:
    """The group of each token of A and of B, and which are linked (A by B), from the tokens' lengths in bytes.

    Both sequences of lengths, none of them zero, must add up to the same bytes.
    """
    n_a, n_b, n_bytes = len(size_a), len(size_b), int(size_a.sum())
    bytes_of_a = SparseRows.of_places(np.repeat(np.arange(n_a), size_a), np.arange(n_bytes), n_a)
    b_of_bytes = SparseRows.of_places(np.arange(n_bytes), np.repeat(np.arange(n_b), size_b), n_bytes)
    overlaps = bytes_of_a.times(b_of_bytes, n_b)
    first, last = overlaps.columns[overlaps.starts[:-1]], overlaps.columns[overlaps.starts[1:] - 1]
    group_a = np.cumsum(np.append(True, first[1:] > last[:-1])[:n_a]) - 1
    group_b = np.zeros(n_b, np.int64)
    group_b[overlaps.columns] = group_a[overlaps.row_of_each()]
    n_groups = int(group_a[-1]) + 1 if n_a else 0
    groups_of_a = SparseRows.of_places(np.arange(n_a), group_a, n_a)
    b_of_groups = SparseRows.of_places(group_b, np.arange(n_b), n_groups)
    return group_a, group_b, groups_of_a.times(b_of_groups, n_b)


@dataclass
class Chunks:
    """What is known of each distinct chunk: ``counts`` (tokens of A and B, groups, links), its groups as text, its links as pairs of ids."""

    sound: np.ndarray
    counts: np.ndarray
    groups: list[str]
    pairs: SparseRows
    ids: np.ndarray


def _written_groups(token_a: np.ndarray, token_b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray, n_groups: int) -> list[str]:
    """``a1,a2|b1`` for each group; most are one token of each, and equal ones of these are written once."""
    size_a, size_b = np.bincount(group_a, minlength=n_groups), np.bincount(group_b, minlength=n_groups)
    from_a, from_b = np.cumsum(size_a) - size_a, np.cumsum(size_b) - size_b
    single = (size_a == 1) & (size_b == 1)
    written = np.empty(n_groups, object)
    ids, inverse = np.unique(token_a[from_a[single]] << 32 | token_b[from_b[single]], return_inverse=True)
    written[single] = np.array([f"{i >> 32}|{i & 0xFFFFFFFF}" for i in ids.tolist()], object)[inverse]
    for g in np.flatnonzero(~single).tolist():
        a, b = token_a[from_a[g] : from_a[g] + size_a[g]], token_b[from_b[g] : from_b[g] + size_b[g]]
        written[g] = f"{','.join(map(str, a.tolist()))}|{','.join(map(str, b.tolist()))}"
    return written.tolist()


def _spelled(chunks: list[bytes], ids: list[list[int]], table: list[bytes]) -> np.ndarray:
    """For each chunk, whether its tokens' bytes are its own."""
    return np.array([b"".join([table[i] for i in own]) == c for c, own in zip(chunks, ids)], bool)


def aligned_chunks(chunks: list[bytes], pair: TokenizerPair) -> Chunks:
    """Encode and align every chunk; those whose tokens don't spell it are not sound and have no tokens."""
    length_a, length_b = (np.array([len(t) for t in table]) for table in (pair.bytes_a, pair.bytes_b))
    sound, counts, written, chunk_of_link, linked = [], [], [], [], []
    for at in range(0, len(chunks), ENCODED_AT_ONCE):
        some = chunks[at : at + ENCODED_AT_ONCE]
        ids_a, ids_b = pair.encode([c.decode() for c in some])
        good = _spelled(some, ids_a, pair.bytes_a) & _spelled(some, ids_b, pair.bytes_b)
        n_a, n_b = (np.where(good, [len(i) for i in ids], 0) for ids in (ids_a, ids_b))
        token_a, token_b = (np.fromiter(chain.from_iterable(compress(ids, good)), np.int64, int(n.sum())) for ids, n in ((ids_a, n_a), (ids_b, n_b)))
        group_a, group_b, links = align(length_a[token_a], length_b[token_b])
        chunk_of_a = np.repeat(np.arange(len(some)), n_a)
        n_groups = np.bincount(chunk_of_a[np.append(True, group_a[1:] != group_a[:-1])[: len(group_a)]], minlength=len(some))
        row = links.row_of_each()
        chunk = chunk_of_a[row]
        texts, ends = _written_groups(token_a, token_b, group_a, group_b, int(n_groups.sum())), np.cumsum(n_groups).tolist()
        written += [";".join(texts[i:j]) for i, j in zip([0, *ends], ends)]
        sound.append(good)
        counts.append(np.stack([n_a, n_b, n_groups, np.bincount(chunk, minlength=len(some))], 1))
        chunk_of_link.append(chunk + at)
        linked.append(token_a[row] << 32 | token_b[links.columns])
    if not chunks:
        return Chunks(np.zeros(0, bool), np.zeros((0, 4), np.int64), [], SparseRows.of_places(np.zeros(0, int), np.zeros(0, int), 0), np.zeros(0, np.int64))
    ids, column = np.unique(np.concatenate(linked), return_inverse=True)
    return Chunks(np.concatenate(sound), np.concatenate(counts), written, SparseRows.of_places(np.concatenate(chunk_of_link), column, len(chunks)), ids)


def chunk_starts(data: np.ndarray, offsets: np.ndarray, cut: bool) -> np.ndarray:
    """Where the chunks of texts that start with a space begin: at each text, and (with ``cut``) at spaces after a character that is no blank.

    Blanks beyond ASCII either take three bytes or start with byte C2, so
    only characters of one byte, or of two that start above C2, count.
    """
    starts = offsets[:-1][np.diff(offsets) > 0]
    if not cut or len(data) < 3:
        return starts
    before, earlier = np.roll(data, 1), np.roll(data, 2)
    plain = (before > 32) & (before < 127) | (before > 127) & (before < 192) & (earlier > 194) & (earlier < 224)
    found = (data == 32) & plain
    found[:1] = False
    found[offsets[1:][offsets[1:] > 0] - 1] = False
    found[starts] = True
    return np.flatnonzero(found)


def aligned_block(texts: pa.Array, pair: TokenizerPair) -> tuple[np.ndarray, list[str], list[bytes], np.ndarray, np.ndarray]:
    """For each text its counts, the hash of its groups and its links; then the linked pairs of ids, and how many texts hold each.

    A text's links are two runs of numbers: the steps between the places of
    its pairs among all pairs, and how often it holds each.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    spaced = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts, pa.scalar("", pa.large_string())))
    slices, known, distinct = [], {}, []
    for row, data, offsets in text_slices(spaced):
        start = chunk_starts(data, offsets, pair.cuts_at_spaces)
        text = np.searchsorted(offsets, start, "right") - 1
        end = np.append(start[1:], offsets[-1:])[: len(start)]
        own, first, inverse = np.unique(span_hashes(prefix_sums(data, _VALUES), start, end), return_index=True, return_inverse=True)
        for h, a, b in zip(own.tolist(), start[first].tolist(), end[first].tolist()):
            if h not in known:
                known[h] = len(known)
                distinct.append(data[a:b].tobytes())
        place = np.array([known[h] for h in own.tolist()], np.int32)
        slices.append((row, len(offsets) - 1, text.astype(np.int32), place[inverse]))
    del known, spaced
    chunks = aligned_chunks(distinct, pair)
    holding = np.zeros(len(chunks.ids), np.int64)
    counts, digests, links = np.zeros((len(texts), 4), np.int64), [""] * len(texts), [b""] * len(texts)
    for row, n_texts, text, chunk in slices:
        whole = np.bincount(text, ~chunks.sound[chunk], n_texts) == 0
        chunk, text = chunk[whole[text]], text[whole[text]]
        edges = np.searchsorted(text, np.arange(n_texts + 1))
        order = chunk.tolist()
        for i in np.flatnonzero(np.diff(edges)).tolist():
            written = ";".join([chunks.groups[c] for c in order[edges[i] : edges[i + 1]]])
            digests[row + i] = hashlib.sha256(written.encode()).hexdigest()
        held, often = np.unique(text.astype(np.int64) * len(chunks.groups) + chunk, return_counts=True)
        texts_by_chunks = SparseRows.of_places(held // max(1, len(chunks.groups)), held % max(1, len(chunks.groups)), n_texts)
        texts_by_chunks.values = often
        for k in range(4):
            counts[row : row + n_texts, k] = np.bincount(text, chunks.counts[chunk, k], n_texts)
        by_pairs = texts_by_chunks.times(chunks.pairs, len(chunks.ids))
        holding += np.bincount(by_pairs.columns, minlength=len(chunks.ids))
        for i, (a, b) in enumerate(zip(by_pairs.starts[:-1].tolist(), by_pairs.starts[1:].tolist())):
            if b > a:
                links[row + i] = np.concatenate([np.diff(by_pairs.columns[a:b], prepend=0), by_pairs.values[a:b]]).astype(np.int32).tobytes()
    return counts, digests, links, chunks.ids, holding


def _scores(links: bytes, documents: np.ndarray, best: np.ndarray) -> tuple[int, int]:
    """``(links whose count is the highest of their A id, sum of all links' counts)``."""
    steps, times = np.frombuffer(links, np.int32).reshape(2, -1).astype(np.int64)
    at = np.cumsum(steps)
    return int(times @ best[at]), int(times @ documents[at])


def alignment_counts(docs: DataFrame, byte_level_file: str, piece_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(<id>, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256)`` for every row of ``docs``.

    ``n_links`` counts pairs of token occurrences that share a group.  A pair
    of ids counts once for each row that links it: ``count_sum`` adds these
    counts up over the row's links, ``n_best`` counts the links whose pair is
    the most frequent one of its A id, ties included.  ``groups_sha256``
    hashes the groups, written ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and texts that the tokens of A or B don't spell
    (a tokenizer that normalizes does that), have zeros and an empty hash.
    Repeated rows count as documents of their own.  The two files must be
    readable on every worker.
    """
    spark, kind = docs.sparkSession, docs.schema[id_column].dataType.simpleString()
    schema = _STORED.format(kind=kind)
    names = [f.split()[0] for f in schema.split(", ")]

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, nothing = tokenizer_pair(byte_level_file, piece_file), pa.null()
        for batch in batches:
            for row, _, offsets in text_slices(batch.column(1), BLOCK_BYTES):
                ids = batch.column(0).slice(row, len(offsets) - 1)
                counts, digests, links, pairs, holding = aligned_block(batch.column(1).slice(row, len(ids)), pair)
                block, places = os.urandom(12).hex(), pa.array(np.arange(len(pairs)))
                columns = [pa.repeat(block, len(ids)), pa.repeat(-1, len(ids)), ids, pa.array(list(counts), pa.list_(pa.int64())), digests, pa.array(links, pa.binary())]
                yield pa.RecordBatch.from_arrays([*(pa.array(c) if isinstance(c, list) else c for c in columns), *(pa.nulls(len(ids), pa.int64()),) * 2], names)
                empty = [pa.nulls(len(pairs), t) for t in (ids.type, pa.list_(pa.int64()), pa.string(), pa.binary())]
                yield pa.RecordBatch.from_arrays([pa.repeat(block, len(pairs)), places, *empty, pa.array(pairs), pa.array(holding)], names)

    path = join_path(new_workspace(spark, "token_alignment"), "blocks")
    docs.select(F.col(id_column).alias("id"), text_column).mapInArrow(encode, schema).write.option("compression", "zstd").parquet(path)
    stored = spark.read.schema(schema).parquet(path)

    held = stored.where("place >= 0").select("block", "place", "pair", "documents")
    counted = held.groupBy("pair").agg(F.sum("documents").alias("total"))
    highest = F.max("total").over(Window.partitionBy(F.shiftright("pair", 32)))
    counted = counted.select("pair", "total", (F.col("total") == highest).alias("best"))
    values = held.join(counted, "pair").select("block", "place", "total", "best", F.lit(None).cast(kind).alias("id"), *(F.lit(None).cast(stored.schema[c].dataType).alias(c) for c in ("counts", "groups_sha256", "links")))
    texts = stored.where("place < 0").select("block", F.lit(1 << 62).alias("place"), F.lit(None).cast("bigint").alias("total"), F.lit(None).cast("boolean").alias("best"), "id", "counts", "groups_sha256", "links")

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, ["block"]):
            n_pairs = len(group) - group.column("total").null_count
            documents, best = (group.column(c).slice(0, n_pairs).to_numpy() for c in ("total", "best"))
            rows = group.slice(n_pairs)
            scored = [_scores(links, documents, best.astype(np.int64)) for links in rows.column("links").to_pylist()]
            counts = np.array(rows.column("counts").to_pylist(), np.int64).reshape(-1, 4)
            columns = [*counts.T, *np.array(scored, np.int64).reshape(-1, 2).T]
            yield pa.RecordBatch.from_arrays([rows.column("id").combine_chunks(), *(pa.array(np.ascontiguousarray(c)) for c in columns), rows.column("groups_sha256").combine_chunks()], out)

    out = [id_column, "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    dealt = values.unionByName(texts).repartition("block").sortWithinPartitions("block", "place")
    return dealt.mapInArrow(score, f"`{id_column}` {kind}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string")
