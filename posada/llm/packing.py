"""Packs tokenized documents into as few training sequences as possible."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posada.llm.tokens import blank_separated_ids
from posada.session import scratch_folder


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Sequence number of each piece when the longest piece comes first and each
    goes to the fullest sequence that has room."""
    place = np.zeros(len(lengths), np.int64)
    room: list[tuple[int, int]] = []
    sequences = 0
    for k in np.argsort(-lengths, kind="stable").tolist():
        at = bisect_left(room, (int(lengths[k]), -1))
        free, place[k] = room.pop(at) if at < len(room) else (capacity, sequences)
        sequences += int(place[k]) == sequences
        if free > lengths[k]:
            insort(room, (free - int(lengths[k]), int(place[k])))
    return place


def _give(k: int, lengths: np.ndarray, place: np.ndarray, fill: np.ndarray, capacity: int) -> bool:
    """Give piece ``k`` to another sequence by the change that moves the most
    tokens and raises the sum of squared fills: a move, or an exchange for one
    piece or for two that are shorter together. False if there is none."""
    own, size = int(place[k]), int(lengths[k])

    def most(gain: np.ndarray, to: np.ndarray) -> tuple[int, int]:
        sound = (gain > 0) & (to != own) & (fill[to] + gain <= capacity) & (fill[to] + gain > fill[own])
        best = int(np.argmax(np.where(sound, gain, 0))) if gain.size else 0
        return (int(gain[best]), best) if gain.size and sound[best] else (0, best)

    targets = np.nonzero((fill > 0) & (fill + size <= capacity) & (fill + size > fill[own]))[0]
    targets = targets[targets != own]
    if targets.size:
        target, back, moved = int(targets[np.argmax(fill[targets])]), [], size
    else:
        order = np.lexsort((lengths, place))  # neighbours in a sequence make the pairs
        a, b = order[:-1], order[1:]
        a, b = a[place[a] == place[b]], b[place[a] == place[b]]
        one, x = most(size - lengths, place)
        two, y = most(size - lengths[a] - lengths[b], place[a])
        moved, back = (one, [x]) if one >= two else (two, [int(a[y]), int(b[y])])
        if not moved:
            return False
        target = int(place[back[0]])
    place[k], place[back] = target, own
    fill[target] += moved
    fill[own] -= moved
    return True


def pack(lengths: np.ndarray, capacity: int, changes: int = 300) -> np.ndarray:
    """Sequence number of each piece, none of them longer than ``capacity``.

    Starts from the best fit. While there are more sequences than the total
    length needs, underfull ones, the emptiest first, give pieces to others by
    moves and exchanges that raise the sum of squared fills. This empties
    sequences, and ends when no change is left or after ``changes`` of them: the
    last sequence too many can hold out for very long."""
    place = best_fit(lengths, capacity)
    fill = np.bincount(place, lengths).astype(np.int64)
    needed = -(-int(lengths.sum()) // capacity)
    index = np.nonzero(fill[place] < capacity)[0]  # full sequences stay as they are
    own_lengths, own_place = lengths[index], place[index]
    changed = True
    while changed and changes > 0 and np.count_nonzero(fill) > needed:
        changed = False
        for giver in np.argsort(fill, kind="stable"):
            while changes > 0 and 0 < fill[giver] < capacity:
                pieces = np.nonzero(own_place == giver)[0]
                changes -= 1  # a search without success counts too
                if not any(_give(int(k), own_lengths, own_place, fill, capacity)
                           for k in pieces[np.argsort(-own_lengths[pieces])]):
                    break
                changed = True
            if changes <= 0 or np.count_nonzero(fill) <= needed:
                break
    place[index] = own_place
    return np.unique(place, return_inverse=True)[1]


def token_pieces(docs: DataFrame, tokenizer_file: str, text: str = "text", doc_id: str = "doc_id",
                 capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """The token ids of every whole text and a closing ``end_id``, cut into
    pieces of ``capacity`` tokens where there are more: doc_id, piece, start,
    length and the CRC-32 of the piece's ids as little-endian 32-bit integers."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from zlib import crc32

        known, end = blank_separated_ids(tokenizer_file), end_id.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for name, content in zip(batch["doc_id"], batch["text"]):
                ids = known.join((content or "").replace("\n", " ").split(" ")) + end
                rows += [(name, k, at // 4, min(len(ids) - at, 4 * capacity) // 4, crc32(ids[at:at + 4 * capacity]))
                         for k, at in enumerate(range(0, len(ids), 4 * capacity))]
            frame = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            frame["doc_id"] = frame["doc_id"].astype("Int64")
            yield frame

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInPandas(
        cut, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint")


def pack_documents(docs: DataFrame, tokenizer_file: str, text: str = "text", doc_id: str = "doc_id",
                   capacity: int = 2048, group_pieces: int = 8192) -> DataFrame:
    """Place every document in sequences of at most ``capacity`` tokens: one row
    per piece with doc_id, piece, start, length, ids_crc32, sequence_id and
    offset (its place in the sequence, without gaps).

    A NULL text counts as empty and is one end token long; repeated rows and
    NULL ids are packed like any others; other columns are ignored; an empty
    table gives no rows. Only the pieces' lengths are dealt out, evenly and
    whatever the ids, to groups of about ``group_pieces``, which tasks pack on
    their own. A group can waste one sequence at most beyond what its local
    search leaves, so the total stays close to the fewest possible."""
    spark, folder = docs.sparkSession, scratch_folder(docs.sparkSession, "pieces")
    token_pieces(docs, tokenizer_file, text, doc_id, capacity).write.parquet(folder)
    pieces = spark.read.parquet(folder)
    groups = max(1, round(pieces.count() / group_pieces))

    def place(group: pd.DataFrame) -> pd.DataFrame:
        number = pack(group["length"].to_numpy(), capacity)
        group["sequence_id"] = (group["part"].to_numpy() << 32) + number
        group["offset"] = group.groupby("sequence_id")["length"].cumsum() - group["length"]
        return group.drop(columns="part")

    dealt = pieces.withColumn("part", F.monotonically_increasing_id() % groups)
    return dealt.groupBy("part").applyInPandas(
        place, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, "
               "offset bigint")
