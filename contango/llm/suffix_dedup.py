"""Removal of long strings that documents repeat from earlier ones, found by merging sorted runs of suffixes."""

from __future__ import annotations

import marshal
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contango.llm.repeats import GAP, MATCH, SEED, Places, front_code, merge_runs, places
from contango.llm.text import doc_id, shown_id
from contango.session import cut_lineage

# Text in one block, and so in one task at a time.
BLOCK_BYTES = 4 << 20
# Seeds at more places than this are not merged in one task; the strings around them are dealt out one by one.
FREQUENT = 10_000
PACKET = "part long, block long, data binary"
RESULT = "id long, n_bytes long, n_removed long, n_spans long, kept binary"


def _packets(parts, blocks, data) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(parts, pa.int64()), pa.array(blocks, pa.int64()),
                                       pa.array(data, pa.binary())], ["part", "block", "data"])


def _pack(*content) -> bytes:
    """Texts and suffixes leave a task compressed; they make up nearly all that is exchanged.

    The more parts there are, the smaller a packet gets, so nothing but the numbers and strings themselves is written.
    """
    return zstandard.compress(marshal.dumps(_plain(content)), 3)


def _unpack(data: pa.Scalar) -> tuple:
    return _restored(marshal.loads(zstandard.decompress(data.as_py())))


def _plain(content):
    """Arrays as [type, row length, bytes], within tuples."""
    if isinstance(content, np.ndarray):
        return [content.dtype.char, content.shape[1] if content.ndim > 1 else 0, content.tobytes()]
    return tuple(map(_plain, content)) if isinstance(content, tuple) else content


def _restored(content):
    if isinstance(content, list):
        numbers = np.frombuffer(content[2], content[0])
        return numbers.reshape(-1, content[1]) if content[1] else numbers
    return tuple(map(_restored, content)) if isinstance(content, tuple) else content


def _planes(numbers: np.ndarray) -> bytes:
    """The first bytes of all numbers, then the second ones and so on, up to the last that is not 0 throughout."""
    planes = numbers.astype(np.uint64).view(np.uint8).reshape(-1, 8).T
    used = int(np.flatnonzero(planes.any(axis=1)).max(initial=0)) + 1
    return bytes([used]) + planes[:used].tobytes()


def _numbers(planes: bytes) -> np.ndarray:
    used = planes[0]
    out = np.zeros(((len(planes) - 1) // used, 8), np.uint8)
    out[:, :used] = np.frombuffer(planes, np.uint8, offset=1).reshape(used, -1).T
    return out.view(np.uint64).reshape(-1)


def _split(key: np.ndarray, *columns: np.ndarray) -> Iterator[tuple]:
    """(value, parts of the columns) for each value of `key`."""
    order = np.argsort(key, kind="stable")
    values, starts = np.unique(key[order], return_index=True)
    yield from zip(values.tolist(), *(np.split(c[order], starts[1:]) for c in columns))


def _seed_hashes(parts: int):
    """Per part of the hash space: the seeds' hashes with the blocks that hold them, once per block.

    Each comes with its number of places in the block, or 1 if a single text has them all.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if not b.num_rows:
                continue
            found = places([t or b"" for t in b.column("text").cast(pa.binary()).to_pylist()])
            if not len(found.hash):
                continue
            block = b.column("block").to_numpy()[found.text]
            order = np.lexsort((block, found.hash))
            h, block, text = found.hash[order], block[order], found.text[order]
            starts = np.flatnonzero(np.r_[True, (h[1:] != h[:-1]) | (block[1:] != block[:-1])])
            several = np.minimum.reduceat(text, starts) != np.maximum.reduceat(text, starts)
            held = np.where(several, np.diff(np.r_[starts, len(h)]), 1)
            h, block = h[starts], block[starts]
            # Within a part the hashes still ascend, so steps between them are small numbers.
            rows = [(p, _pack(_planes(np.diff(x, prepend=np.uint64(0))), _planes(b), _planes(n)))
                    for p, x, b, n in _split(h % np.uint64(parts), h, block, held)]
            yield _packets([p for p, _ in rows], [None] * len(rows), [d for _, d in rows])

    return run


def _shared_hashes(frequent: int):
    """Of one part of the hash space: per block, the hashes that more than one document holds, the frequent ones marked."""

    def run(table: pa.Table) -> pa.Table:
        packets = (map(_numbers, _unpack(d)) for d in table.column("data"))
        h, block, held = (np.concatenate(c) for c in zip(*(
            (np.cumsum(h), b.astype(np.int64), n.astype(np.int64)) for h, b, n in packets)))
        order = np.argsort(h, kind="stable")
        h, block, held = h[order], block[order], held[order]
        starts = np.flatnonzero(np.r_[True, h[1:] != h[:-1]])
        total = np.repeat(np.add.reduceat(held, starts), np.diff(np.r_[starts, len(h)]))
        shared = total > 1
        rows = []
        for b, x, often in _split(block[shared], h[shared], total[shared] > frequent):
            x, first = np.unique(x, return_index=True)
            rows.append((b, _pack(_planes(np.diff(x, prepend=np.uint64(0))), np.packbits(often[first]))))
        return pa.Table.from_batches([_packets([None] * len(rows), [b for b, _ in rows], [d for _, d in rows])])

    return run


def _text_packets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ids and texts, put together by block."""
    for b in batches:
        blocks: dict[int, list[tuple[int, bytes]]] = defaultdict(list)
        for block, i, t in zip(*(b.column(c).to_pylist() for c in ("block", "id")), b.column("text").cast(pa.binary())):
            blocks[block].append((i, t.as_py() or b""))
        yield _packets([None] * len(blocks), list(blocks), [_pack(tuple(rows)) for rows in blocks.values()])


def _texts(table: pa.Table) -> tuple[list[int], list[bytes]]:
    """Ids and texts of one block, in an order that only they decide."""
    rows = sorted(row for d in table.column("data") for row in _unpack(d)[0])
    return [i for i, _ in rows], [t for _, t in rows]


class Strings(NamedTuple):
    """The strings around a block's frequent seeds, each distinct one numbered, and the places that consist of them."""
    text: np.ndarray
    first: np.ndarray
    stretch: np.ndarray  # per place; equal stretches of text are stored once
    sizes: np.ndarray  # strings in each stretch
    numbers: np.ndarray  # of the strings of all stretches, one after the other
    least: np.ndarray  # the smallest id that holds each string


def _strings(found: Places, ids: list[int], texts: list[bytes]) -> tuple[Strings, np.ndarray]:
    """The strings at the places, and their 128-bit hashes as two numbers each."""
    holders: dict[bytes, int] = {}
    number: dict[bytes, int] = {}
    stretch = []
    for t, first, n in zip(*(c.tolist() for c in found[:3])):
        own = texts[t][first:first + n + MATCH - 1]
        stretch.append(number.setdefault(own, len(number)))
        holders[own] = min(ids[t], holders.get(own, ids[t]))
    hashes: dict[bytes, int] = {}
    sizes, numbers, least = [], [], []
    for own, holder in holders.items():
        sizes.append(len(own) - MATCH + 1)
        for i in range(sizes[-1]):
            k = hashes.setdefault(xxhash.xxh3_128_digest(own[i:i + MATCH]), len(hashes))
            if k == len(least):
                least.append(holder)
            least[k] = min(least[k], holder)
            numbers.append(k)
    return (Strings(found.text, found.first, *(np.array(c, np.int64) for c in (stretch, sizes, numbers, least))),
            np.frombuffer(b"".join(hashes), np.uint64).reshape(-1, 2))


def _least_holders(table: pa.Table) -> pa.Table:
    """Of one part of the strings around frequent seeds: tells every block which of its strings a smaller id holds."""
    data = [_unpack(d) for d in table.column("data")]
    block = np.repeat(table.column("block").to_numpy(), [len(n) for n, _, _ in data])
    number, hashes, least = (np.concatenate(c) for c in zip(*data))
    order = np.lexsort((least, hashes[:, 1], hashes[:, 0]))
    block, number, hashes, least = block[order], number[order], hashes[order], least[order]
    new = np.r_[True, (hashes[1:] != hashes[:-1]).any(axis=1)]
    smallest = least[new][np.cumsum(new) - 1]
    lower = smallest < least
    rows = [(b, _pack(n, s)) for b, n, s in _split(block[lower], number[lower], smallest[lower])]
    return pa.Table.from_batches([_packets([-1] * len(rows), [b for b, _ in rows], [d for _, d in rows])])


def _later_strings(strings: Strings, ids: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Where in the block's joined texts strings begin that a smaller id holds."""
    n = strings.sizes[strings.stretch]
    within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    offset = np.cumsum(strings.sizes) - strings.sizes
    number = strings.numbers[np.repeat(offset[strings.stretch], n) + within]
    begin = np.repeat(start[strings.text] + strings.first, n) + within
    return begin[np.repeat(ids[strings.text], n) > strings.least[number]]


def _sorted_runs(parts: int):
    """Cuts a block's candidate suffixes into sorted, front-coded runs, one per part of the hash space.

    Strings around frequent seeds go out by their own hashes instead, to parts with negative numbers.
    """

    def run(docs: pa.Table, hashes: pa.Table) -> pa.Table:
        if not docs.num_rows or not hashes.num_rows:
            return pa.Table.from_batches([_packets([], [], [])])
        block = docs.column("block")[0].as_py()
        ids, texts = _texts(docs)
        packets = [(np.cumsum(_numbers(h)), f) for h, f in map(_unpack, hashes.column("data"))]
        shared = np.concatenate([h for h, _ in packets])
        often = np.concatenate([np.unpackbits(f, count=len(h)) for h, f in packets]).astype(bool)
        order = np.argsort(shared)
        shared, often = shared[order], often[order]
        found = places(texts)
        at = np.minimum(np.searchsorted(shared, found.hash), len(shared) - 1)
        known = shared[at] == found.hash
        strings, string_hashes = _strings(Places(*(c[known & often[at]] for c in found)), ids, texts)
        found = Places(*(c[known & ~often[at]] for c in found))
        keys: dict[int, dict[bytes, list[int]]] = defaultdict(dict)
        part_of = (found.hash % np.uint64(parts)).tolist()
        for i, (part, t, first, end, seed) in enumerate(zip(part_of, *(c.tolist() for c in (
                found.text, found.first, found.first + found.n + MATCH - 1, found.seed)))):
            text = texts[t]
            # The suffix from the seed on, then what stands before it, read backwards.
            key = text[seed:end] + GAP + text[first:seed][::-1]
            keys[part].setdefault(key, []).append(i)
        out = []
        holder = np.array(ids, np.int64)[found.text].tolist()
        key_number, key_least = [0] * len(part_of), []
        for part, own in keys.items():
            ordered = sorted(own)
            base = len(key_least)
            for k, key in enumerate(ordered, base):
                for i in own[key]:
                    key_number[i] = k
                key_least.append(min(map(holder.__getitem__, own[key])))
            out.append((part, _pack(base, front_code(ordered), _planes(np.array(key_least[base:], np.int64)))))
        to = (string_hashes[:, 0] % np.uint64(parts)).astype(np.int64)
        out += [(-1 - p, _pack(*columns)) for p, *columns in _split(
            to, np.arange(len(to)), string_hashes, strings.least)]
        # Without a part: what the block needs to read the answers.
        out.append((None, _pack(found.text, found.first, found.n, np.array(key_number, np.int64), np.array(key_least, np.int64), tuple(strings))))
        return pa.Table.from_batches([_packets([p for p, _ in out], [block] * len(out), [d for _, d in out])])

    return run


def _family(members: list[tuple[bytes, int, list[tuple[int, int]]]]) -> Iterator[tuple[int, int, int, int]]:
    """Answers for the keys that share a seed: (run, key, least id, bits of the strings a smaller id holds).

    Equal keys agree in all their strings. Different keys may still share some,
    where a repeated passage begins or ends, so those are looked up one by one.
    """
    masks = [0] * len(members)
    if len({least for _, least, _ in members}) > 1:
        members = sorted(members, key=lambda m: m[1])
        first: dict[bytes, int] = {}
        for k, (key, least, _) in enumerate(members):
            right, _, left = key.partition(GAP)
            whole = left[::-1] + right
            # Ids ascend, so whoever named a string first has its smallest id.
            for i in range(len(whole) - MATCH + 1):
                if first.setdefault(whole[i:i + MATCH], least) < least:
                    masks[k] |= 1 << i
    for mask, (_, least, holders) in zip(masks, members):
        if mask or len(holders) > 1:
            yield from ((run, number, least, mask) for run, number in holders)


def _merge(table: pa.Table) -> pa.Table:
    """Merges all runs of one part and tells every block the smallest id that holds each of its keys."""
    if table.column("part")[0].as_py() < 0:
        return _least_holders(table)
    runs = [(b.as_py(), base, coded, _numbers(leasts)) for b, (base, coded, leasts) in zip(
        table.column("block"), map(_unpack, table.column("data")))]
    position = [0] * len(runs)
    answers: dict[int, list[tuple[int, int, int]]] = defaultdict(list)

    def settle(members) -> None:
        if len(members) == 1 and len(members[0][2]) == 1:
            return  # a single key of a single block
        for r, number, least, mask in _family(members):
            answers[runs[r][0]].append((number, least, mask))

    members: list = []
    for shared, key, r in merge_runs([coded for _, _, coded, _ in runs]):
        _, base, _, leasts = runs[r]
        least, number = int(leasts[position[r]]), base + position[r]
        position[r] += 1
        if members and shared < SEED:
            settle(members)
            members = []
        if members and shared == len(key) == len(members[-1][0]):
            same, seen, holders = members[-1]
            members[-1] = (same, min(seen, least), holders)
            holders.append((r, number))
        else:
            members.append((key, least, [(r, number)]))
    settle(members)
    return pa.Table.from_batches([_packets([0] * len(answers), list(answers), [
        _pack(np.array(a, np.int64)) for a in answers.values()])])


def _removed(docs: pa.Table, packets: pa.Table) -> pa.Table:
    """One block's texts without the bytes that strings of smaller ids cover."""
    ids, texts = _texts(docs)
    start = np.r_[0, np.cumsum([len(t) for t in texts])].astype(np.int64)
    change = np.zeros(start[-1] + 1, np.int32)
    data = [(p.as_py(), _unpack(d)) for p, d in zip(packets.column("part"), packets.column("data"))]
    own = next((d for p, d in data if p is None), None)
    if own is not None:
        text, first, n, number, least, strings = own
        strings = Strings(*strings)._replace(least=strings[-1].copy())
        least = least.copy()
        mask = np.zeros(len(least), np.int64)
        for p, answer in data:
            if p is not None and p < 0:
                strings.least[answer[0]] = answer[1]
            elif p is not None:
                key, smallest, bits = answer[0].T
                least[key], mask[key] = smallest, bits
        begins = _later_strings(strings, np.array(ids, np.int64), start)
        np.add.at(change, begins, 1)
        np.add.at(change, begins + MATCH, -1)
        later = np.array(ids, np.int64)[text] > least[number]
        begin = start[text] + first
        np.add.at(change, begin[later], 1)
        np.add.at(change, (begin + n + MATCH - 1)[later], -1)
        for i in np.flatnonzero(~later & (mask[number] != 0)):
            bits = int(mask[number[i]])
            for s in (s for s in range(int(n[i])) if bits >> s & 1):
                change[begin[i] + s] += 1
                change[begin[i] + s + MATCH] -= 1
    gone = np.cumsum(change[:-1]) > 0
    rows = []
    for i, t, at in zip(ids, texts, start):
        cut = gone[at:at + len(t)]
        removed = int(cut.sum())
        spans = int((cut[1:] & ~cut[:-1]).sum() + cut[0]) if removed else 0
        rows.append((i, len(t), removed, spans, np.frombuffer(t, np.uint8)[~cut].tobytes() if removed else t))
    columns = list(zip(*rows)) or [()] * 5
    return pa.table([pa.array(c, k) for c, k in zip(columns, [pa.int64()] * 4 + [pa.binary()])],
                    names=["id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame, block_bytes: int = BLOCK_BYTES, frequent: int = FREQUENT) -> DataFrame:
    """`(id, n_bytes, n_removed, n_spans, kept)`: every text without what it repeats from smaller ids.

    A byte goes if any string of 50 bytes around it also starts in a document
    with a smaller id; texts are compared as UTF-8, whole, and as they came in.
    `kept` is binary, as a cut may fall inside a character.

    Sorting all suffixes would move each text fifty times over, so places
    that every repeat has in common are chosen by content, about one in
    seventeen bytes, and only hashes of them are exchanged first. The suffixes
    at places that several documents hold are then sorted block by block,
    exchanged as front-coded runs and merged; what surrounds a place tells
    for all strings around it whether a smaller id holds them. Copies of a key
    collapse within each run. Places with more than `frequent` occurrences, as in
    a passage of very many documents, are not merged: the strings around them
    are compared by 128-bit hashes, which spread over all tasks. Null texts are empty, repeated rows give
    repeated rows.
    """
    rows = docs.select(doc_id(docs).alias("id"), docs["text"].cast("string").alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = total // block_bytes + 1
    rows = rows.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(parts)))
    shared = rows.mapInArrow(_seed_hashes(parts), PACKET).groupBy("part").applyInArrow(
        _shared_hashes(frequent), PACKET)
    texts = rows.mapInArrow(_text_packets, PACKET)
    runs = cut_lineage(texts.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(_sorted_runs(parts), PACKET))
    answers = runs.where("part is not null").groupBy("part").applyInArrow(_merge, PACKET)
    packets = runs.where("part is null").unionByName(answers)
    return texts.groupBy("block").cogroup(packets.groupBy("block")).applyInArrow(_removed, RESULT)


def repeat_report(docs: DataFrame) -> DataFrame:
    """`(doc_id, n_bytes, n_removed, n_spans, kept_sha256)` of every row."""
    return remove_repeats(docs).select(shown_id("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans",
                                       F.sha2("kept", 256).alias("kept_sha256"))
