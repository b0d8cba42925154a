"""Byte-level BPE encoding and decoding with a two-tier lookup.

Pre-tokens that are themselves in the vocabulary are resolved by a minimal
perfect hash over the vocabulary.  Only the others are merged, with a heap of
candidate merges over a linked list of their bytes.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame

# Where a text is cut before merging: contractions, words, numbers, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Pre-tokens a task keeps resolved; it starts afresh beyond that, which costs time but changes nothing.
CACHE_ENTRIES = 600_000
# Characters of text whose new pre-tokens are looked up together.
GROUP_CHARS = 1 << 20

MASK = (1 << 64) - 1
KEYS_PER_BUCKET = 4


def _slot(digest: int, shift: int, size: int) -> int:
    """Slot of a key when its bucket has the given shift."""
    x = (digest ^ (shift * 0x9E3779B97F4A7C15)) & MASK
    x = ((x ^ (x >> 32)) * 0xD6E8FEB86659FD93) & MASK
    return (x >> 32) % size


class PerfectHash:
    """A minimal perfect hash from byte strings to their places in a list.

    Keys fall into small buckets; each bucket stores the first shift that sends
    all its keys to free slots, so n keys take exactly n slots.
    """

    def __init__(self, keys: list[bytes]):
        size = len(keys)
        self.digests = np.zeros(size, dtype=np.uint64)
        self.places = np.zeros(size, dtype=np.int64)
        self.shifts = np.zeros(max(1, size // KEYS_PER_BUCKET), dtype=np.int64)
        buckets: list[list[tuple[int, int]]] = [[] for _ in self.shifts]
        for place, key in enumerate(keys):
            digest = xxhash.xxh3_64_intdigest(key)
            buckets[digest % len(buckets)].append((digest, place))
        free = [True] * size
        order = sorted(range(len(buckets)), key=lambda b: -len(buckets[b]))
        single = next((i for i, b in enumerate(order) if len(buckets[b]) < 2), len(order))
        for bucket in order[:single]:
            shift = 0
            while True:
                slots = {_slot(digest, shift, size) for digest, _ in buckets[bucket]}
                if len(slots) == len(buckets[bucket]) and all(free[slot] for slot in slots):
                    break
                shift += 1
            self._fill(bucket, shift, [(_slot(d, shift, size), d, p) for d, p in buckets[bucket]], free)
        # a bucket of one key names its slot directly, as a negative shift
        rest = iter([slot for slot in range(size) if free[slot]])
        for bucket in order[single:]:
            for digest, place in buckets[bucket]:
                slot = next(rest)
                self._fill(bucket, -slot - 1, [(slot, digest, place)], free)

    def _fill(self, bucket: int, shift: int, entries: list[tuple[int, int, int]], free: list[bool]) -> None:
        self.shifts[bucket] = shift
        for slot, digest, place in entries:
            free[slot] = False
            self.digests[slot], self.places[slot] = digest, place

    def find(self, keys: list[bytes]) -> np.ndarray:
        """Place of each key, or -1 where its digest is not among the stored ones."""
        if not keys or not len(self.places):
            return np.full(len(keys), -1)
        digests = np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys))
        shifts = self.shifts[digests % np.uint64(len(self.shifts))]
        x = digests ^ (shifts.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        slots = ((x >> np.uint64(32)) % np.uint64(len(self.places))).astype(np.int64)
        slots = np.where(shifts < 0, -shifts - 1, slots)
        return np.where(self.digests[slots] == digests, self.places[slots], -1)


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> tuple[int, ...]:
    """Token ids of one pre-token: the lowest-ranked neighbouring pair merges first, the leftmost of equals."""
    size = len(piece)
    following = list(range(1, size + 1))
    before = list(range(-1, size - 1))
    pair = [ranks.get(piece[i:i + 2], -1) for i in range(size - 1)]
    pair.append(-1)
    heap = [rank * size + i for i, rank in enumerate(pair) if rank >= 0]
    heapify(heap)
    while heap:
        rank, left = divmod(heappop(heap), size)
        if pair[left] != rank:
            continue
        right = following[left]
        end = following[right]
        following[left] = end
        pair[right] = -1
        if end < size:
            before[end] = left
            joined = pair[left] = ranks.get(piece[left:following[end]], -1)
            if joined >= 0:
                heappush(heap, joined * size + left)
        else:
            pair[left] = -1
        previous = before[left]
        if previous >= 0:
            joined = pair[previous] = ranks.get(piece[previous:end], -1)
            if joined >= 0:
                heappush(heap, joined * size + previous)
    ids = []
    place = 0
    while place < size:
        ids.append(ranks[piece[place:following[place]]])
        place = following[place]
    return tuple(ids)


class Codec:
    """Encodes texts to token ids and decodes ids to bytes."""

    def __init__(self, vocabulary: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = vocabulary
        self.tokens = {rank: token for token, rank in vocabulary.items()}
        self.keys = list(vocabulary)
        self.whole = PerfectHash(self.keys)
        self.split = regex.compile(pattern).findall
        self.known: dict[str, tuple[int, ...]] = {}

    def encode(self, texts: Iterable[str]) -> Iterator[list[int]]:
        """Token ids of each text."""
        group: list[list[str]] = []
        chars = 0
        for text in texts:
            group.append(self.split(text))
            chars += len(text)
            if chars >= GROUP_CHARS:
                yield from self._encode_group(group)
                group, chars = [], 0
        yield from self._encode_group(group)

    def _encode_group(self, group: list[list[str]]) -> Iterator[list[int]]:
        if len(self.known) > CACHE_ENTRIES:
            self.known = {}
        known = self.known
        new = list(set(chain.from_iterable(group)).difference(known))
        raw = [piece.encode() for piece in new]
        for piece, key, place in zip(new, raw, self.whole.find(raw).tolist(), strict=True):
            if place >= 0 and self.keys[place] == key:
                known[piece] = (self.ranks[key],)
            else:
                known[piece] = merge_bytes(key, self.ranks)
        for pieces in group:
            yield list(chain.from_iterable(map(known.__getitem__, pieces)))

    def decode(self, ids: Iterable[int]) -> bytes:
        """The bytes the token ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids))


def read_vocabulary(path: str) -> dict[bytes, int]:
    """Ranks by token from a file with one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


@lru_cache(maxsize=2)
def load_codec(path: str) -> Codec:
    """The codec of a vocabulary file, built once per process."""
    return Codec(read_vocabulary(path))


def encode_documents(documents: DataFrame, vocabulary_path: str, with_ids: bool = False) -> DataFrame:
    """Token ids of every document's whole text, and the text decoded from them, as digests.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined
    by commas) and ``decoded_sha256`` (of the decoded bytes); ``with_ids`` adds
    the ids themselves as ``ids``.  A NULL text counts as empty and has no
    tokens.  The vocabulary file must be readable under the same path on every
    node.
    """
    fields = [pa.field("doc_id", pa.int64()), pa.field("n_tokens", pa.int64()), pa.field("ids_sha256", pa.string()),
              pa.field("decoded_sha256", pa.string())]
    schema = pa.schema(fields + [pa.field("ids", pa.list_(pa.int32()))] * with_ids)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load_codec(vocabulary_path)
        decimal = {rank: str(rank) for rank in codec.tokens}
        for batch in batches:
            rows: list[tuple] = []
            for ids in codec.encode(text or "" for text in batch.column(1).to_pylist()):
                rows.append((len(ids), hashlib.sha256(",".join(map(decimal.__getitem__, ids)).encode()).hexdigest(),
                             hashlib.sha256(codec.decode(ids)).hexdigest(), *([ids] * with_ids)))
            if rows:
                columns = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).cast(pa.int64()),
                     *(pa.array(values, field.type) for values, field in zip(columns, list(schema)[1:], strict=True))],
                    schema=schema)

    return documents.select("doc_id", "text").mapInArrow(
        encode, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids)
