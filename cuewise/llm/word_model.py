"""Language-model scores of texts: an interpolated modified Kneser-Ney model of word pairs.

The chance of a word after another one is its discounted share of the first word's followers, plus what the
discounts leave times the share of all distinct pairs that end with the word. Words that the model doesn't
know share what the discounts leave there.

Spark counts all words and all pairs. Each task counts its own texts first and sends sorted, packed arrays
by slice, so frequent words cost little and no slice follows one hot word. The slices are written as sorted
arrays of word hashes and of pairs, each with its counts. Workers map these files into memory, so the model
may be larger than a worker, and all workers of a machine share what they have read.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuewise.llm.common import WHITE_SPACE, chunks, mix, word_hashes

#: Bytes of text whose words and pairs one slice of the model holds, about.
SLICE_BYTES = 32 << 20
#: Stands before the first and after the last word of a text.
END = np.uint64(0x9E3779B97F4A7C15)
PACKED = "slice long, keys binary, times binary"


def local_folder(path: str) -> str:
    """The path for a folder that all machines have mounted, such as a network drive."""
    parsed = urlparse(path)
    if parsed.scheme not in ("", "file"):
        raise ValueError(f"workers map the model's files into memory, so its folder must be mounted: {path}")
    return parsed.path


def _packed(values: np.ndarray) -> bytes:
    """Ascending integers, or small ones, as compressed bytes; equal places of all integers stand together."""
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes())


def _unpacked(data: bytes, kind: str) -> np.ndarray:
    raw = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return np.ascontiguousarray(raw.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _sliced(slices: np.ndarray, keys: np.ndarray, *columns: np.ndarray) -> Iterator[tuple[int, bytes, ...]]:
    """Ascending keys and their counts, packed by slice."""
    order = np.argsort(slices, kind="stable")
    own, begins = np.unique(slices[order], return_index=True)
    for number, low, high in zip(own.tolist(), begins, [*begins[1:], len(order)], strict=True):
        at = order[low:high]
        yield (number, _packed(np.diff(keys[at], prepend=np.uint64(0))), *[_packed(column[at].astype("<u4")) for column in columns])


def _summed(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys of a slice and how often each one occurs."""
    keys = np.concatenate([np.cumsum(_unpacked(one, "<u8"), dtype=np.uint64) for one in table["keys"].to_pylist()])
    times = np.concatenate([_unpacked(one, "<u4") for one in table["times"].to_pylist()])
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(times[order].astype(np.int64), first)


def _save(folder: str, name: str, number: int, values: np.ndarray) -> None:
    """Write an array under its final name at once, so that a repeated task does no harm."""
    part = f"{folder}/{name}-{number}.{uuid.uuid4().hex}"
    with open(part, "wb") as file:
        np.save(file, values)
    os.replace(part, f"{folder}/{name}-{number}.npy")


def _tokens(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of every word of each text and of its end."""
    rows, words = word_hashes(text, WHITE_SPACE)
    ends = np.searchsorted(rows, np.arange(len(text)), side="right")
    return np.insert(rows, ends, np.arange(len(text))), np.insert(words, ends, END)


def _discounts(seen: np.ndarray) -> np.ndarray:
    """What to take off counts of 0, 1, 2 and more, from how many counts are 1, 2, 3 and 4."""
    if not all(seen):
        return np.array([0.0, 0.5, 1.0, 1.5])
    rate = seen[0] / (seen[0] + 2 * seen[1])
    found = [0.0, *[n - (n + 1) * rate * seen[n] / seen[n - 1] for n in (1, 2, 3)]]
    # Few or odd texts can give discounts out of range.
    return np.clip(found, [0, 0.1, 0.1, 0.1], [0, 1, 2, 3])


def _how_many(counts: np.ndarray) -> np.ndarray:
    """How many counts are 1, 2, 3 and 4."""
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5].astype(np.int64)


@dataclass
class WordModel:
    """The folder with the model's arrays, and the few numbers that hold for all of them."""

    folder: str
    slices: int
    begins: np.ndarray  # number of the first word of each slice, and how many there are
    total: int
    hot: float = 0.0
    pair_discounts: np.ndarray | None = None
    word_discounts: np.ndarray | None = None
    pairs: int = 0
    left_over: float = 0.0

    def __post_init__(self):
        self.files = {}

    def __getstate__(self):
        return self.__dict__ | {"files": {}}

    def array(self, name: str, number: int) -> np.ndarray:
        """A slice of an array, mapped into memory at first use; empty if nothing fell into it."""
        if (name, number) not in self.files:
            path = f"{self.folder}/{name}-{number}.npy"
            self.files[name, number] = np.load(path, mmap_mode="r") if os.path.exists(path) else np.zeros(0, np.uint64)
        return self.files[name, number]

    def _find(self, keys: str, slices: np.ndarray, wanted: np.ndarray, fields: list[str]) -> list[np.ndarray]:
        """The place of each ascending key in its slice, or -1, and the fields kept there, or 0."""
        found = [np.full(len(wanted), -1, np.int64), *[np.zeros(len(wanted), np.int64) for _ in fields]]
        order = np.argsort(slices, kind="stable")
        own, begins = np.unique(slices[order], return_index=True)
        for number, low, high in zip(own.tolist(), begins, [*begins[1:], len(order)], strict=False):  # there may be none
            known = self.array(keys, number)
            if not len(known):
                continue
            at = order[low:high]
            where = np.minimum(np.searchsorted(known, wanted[at]), len(known) - 1)
            right = known[where] == wanted[at]
            at, where = at[right], where[right]
            found[0][at] = where
            for column, name in zip(found[1:], fields, strict=True):
                column[at] = self.array(name, number)[where]
        return found

    def slice_of(self, hashes: np.ndarray) -> np.ndarray:
        return (((hashes >> np.uint64(32)) * np.uint64(self.slices)) >> np.uint64(32)).astype(np.int64)

    def words(self, hashes: np.ndarray, fields: list[str]) -> list[np.ndarray]:
        """The number of each word, or -1, and its fields."""
        slices = self.slice_of(hashes)
        place, *rest = self._find("words", slices, hashes, fields)
        return [np.where(place < 0, -1, place + self.begins[slices]), *rest]

    def pair_slices(self, codes: np.ndarray, firsts: np.ndarray, times: np.ndarray) -> np.ndarray:
        """Pairs stand in the slice of their first word; those of a frequent one are spread over all."""
        home = np.searchsorted(self.begins, firsts, side="right") - 1
        return np.where(times > self.hot, self.slice_of(mix(codes)), home)

    def pair_counts(self, codes: np.ndarray, firsts: np.ndarray, times: np.ndarray) -> np.ndarray:
        return self._find("pairs", self.pair_slices(codes, firsts, times), codes, ["pair_times"])[1]


def _coded(firsts: np.ndarray, seconds: np.ndarray) -> np.ndarray:
    return (firsts.astype(np.uint64) << np.uint64(32)) | seconds.astype(np.uint64)


def train_word_model(docs: DataFrame, folder: str) -> WordModel:
    """Count all texts and write the model to a new folder that all machines have mounted.

    Takes ``text`` and ignores other columns. Words are separated by white space and A-Z count as a-z. A
    null text counts as empty. Without any text, all words are equally likely.
    """
    folder = local_folder(folder)
    os.makedirs(folder)
    texts = docs.select("text")
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    slices = max(1, -(-size // SLICE_BYTES))
    model = WordModel(folder, slices, np.zeros(slices + 1, np.int64), 0)

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, limit=4 * (4 << 20)):
            keys, times = np.unique(_tokens(batch["text"])[1], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*_sliced(model.slice_of(keys), keys, times), strict=True)],
                                             ["slice", "keys", "times"])

    def keep_words(key: tuple, table: pa.Table) -> pa.Table:
        keys, times = _summed(table)
        _save(folder, "words", key[0].as_py(), keys)
        _save(folder, "word_times", key[0].as_py(), times)
        return pa.table({"slice": [key[0].as_py()], "words": [len(keys)], "total": [int(times.sum())]})

    found = texts.mapInArrow(count_words, PACKED).groupBy("slice").applyInArrow(keep_words, "slice long, words long, total long").collect()
    sizes = {row["slice"]: row["words"] for row in found}  # a few numbers per slice
    model.begins = np.cumsum([0, *[sizes.get(number, 0) for number in range(slices)]])
    model.total = sum(row["total"] for row in found)
    model.hot = model.total / slices / 4
    if model.begins[-1] >= 1 << 32:
        raise ValueError("more than 2**32 different words")

    def count_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, limit=4 * (4 << 20)):
            keys, word = np.unique(np.append(_tokens(batch["text"])[1], END), return_inverse=True)
            number, times = model.words(keys, ["word_times"])
            codes, index, n = np.unique(_coded(number[np.roll(word, 1)[:-1]], number[word[:-1]]), return_index=True, return_counts=True)
            first = np.roll(word, 1)[index]
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*_sliced(
                model.pair_slices(codes, number[first], times[first]), codes, n), strict=True)], ["slice", "keys", "times"])

    def keep_pairs(key: tuple, table: pa.Table) -> pa.Table:
        codes, times = _summed(table)
        own = key[0].as_py()
        _save(folder, "pairs", own, codes)
        _save(folder, "pair_times", own, times.astype(np.min_scalar_type(times.max())))
        _save(folder, "pairs_seen", own, _how_many(times))
        # Per word: how many pairs it starts that occur once, twice and more often, and how many it ends.
        firsts, seconds = (codes >> np.uint64(32)).astype(np.int64), (codes & np.uint64(0xFFFFFFFF)).astype(np.int64)
        words, place = np.unique(np.concatenate([firsts, seconds]), return_inverse=True)
        starts, ends = place[: len(codes)], place[len(codes) :]
        columns = [*[np.bincount(starts[np.minimum(times, 3) == n], minlength=len(words)) for n in (1, 2, 3)], np.bincount(ends, minlength=len(words))]
        home = np.searchsorted(model.begins, words, side="right") - 1
        return pa.table([pa.array(column) for column in zip(*_sliced(home, words.astype(np.uint64), *columns), strict=True)],
                        ["slice", "keys", "once", "twice", "more", "ends"])

    names = ["once", "twice", "more", "ends"]

    def keep_neighbours(key: tuple, table: pa.Table) -> pa.Table:
        own = key[0].as_py()
        totals = np.zeros((4, model.begins[own + 1] - model.begins[own]), np.int64)
        for row in table.to_pylist():
            at = np.cumsum(_unpacked(row["keys"], "<u8"), dtype=np.uint64).astype(np.int64) - model.begins[own]
            for total, name in zip(totals, names, strict=True):
                total[at] += _unpacked(row[name], "<u4")
        for total, name in zip(totals, names, strict=True):
            _save(folder, name, own, total.astype(np.min_scalar_type(total.max())))
        return pa.table({"seen": [_how_many(totals[3]).tolist()], "words": [int((totals[3] > 0).sum())], "pairs": [int(totals[3].sum())]})

    parts = (texts.mapInArrow(count_pairs, PACKED).groupBy("slice")
             .applyInArrow(keep_pairs, "slice long, keys binary, once binary, twice binary, more binary, ends binary"))
    found = parts.groupBy("slice").applyInArrow(keep_neighbours, "seen array<long>, words long, pairs long").collect()
    seen = np.sum([row["seen"] for row in found] or [[0] * 4], axis=0)
    model.pairs = sum(row["pairs"] for row in found)
    model.word_discounts = _discounts(seen)
    more = sum(row["words"] for row in found) - seen[0] - seen[1]
    model.left_over = float(model.word_discounts[1:] @ [seen[0], seen[1], more])
    model.pair_discounts = _discounts(np.sum([model.array("pairs_seen", number) for number in range(slices)
                                              if len(model.array("pairs_seen", number))] or [[0] * 4], axis=0))
    model.files = {}
    return model


def score_texts(docs: DataFrame, model: WordModel) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score and score of every document.

    Tokens are the words and one end. ``n_known`` of them occur in the ``train_tokens`` that the model has
    seen. ``score`` is the log10 probability of the text, and ``base_score`` the one by word counts alone, each
    plus 0.1. A text's perplexity is 10 ** (-score / n_tokens).
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"]

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        known_words = int(model.begins[-1])
        for batch in chunks(batches):
            rows, tokens = _tokens(batch["text"])
            keys, word = np.unique(np.append(tokens, END), return_inverse=True)
            number, times, once, twice, more, ends = model.words(keys, ["word_times", "once", "twice", "more", "ends"])
            first, second = np.roll(word, 1)[:-1], word[:-1]
            total = max(model.pairs, 1)
            share = (ends - model.word_discounts[np.minimum(ends, 3)] + (model.left_over if model.pairs else 1) / (known_words + 1)) / total
            left = np.where(times > 0, (np.stack([once, twice, more], 1) @ model.pair_discounts[1:]) / np.maximum(times, 1), 1.0)
            codes, index, place = np.unique(_coded(number[first] + 1, number[second] + 1), return_index=True, return_inverse=True)
            one, other = first[index], second[index]
            both = np.flatnonzero((number[one] >= 0) & (number[other] >= 0))
            n = np.zeros(len(codes), np.int64)
            n[both] = model.pair_counts(_coded(number[one[both]], number[other[both]]), number[one[both]], times[one[both]])
            chance = np.log10((n - model.pair_discounts[np.minimum(n, 3)]) / np.maximum(times[one], 1) + left[one] * share[other])
            base = np.log10((times + 0.1) / (model.total + 0.1 * (known_words + 1)))
            count = lambda weights=None: np.bincount(rows, weights, batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(count()), pa.array(count(times[second] > 0).astype(np.int64)),
                 pa.array(np.full(batch.num_rows, model.total)), pa.array(count(base[second])), pa.array(count(chance[place]))], names)

    return docs.select("doc_id", "text").mapInArrow(
        score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
