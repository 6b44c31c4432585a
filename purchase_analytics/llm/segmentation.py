"""Distinct random segmentations of texts into the pieces of a SentencePiece model.

All ways to cut a text into pieces form a lattice. Giving every complete path its log
probability plus Gumbel noise and taking the k largest draws k distinct segmentations
without replacement. The noise is not drawn per path but top down: the best path below
a lattice node is known before the path is, so a best-first search expands only the k
winners. After each winner, its alternatives are the subtrees that leave it at one of
its pieces.

The lattice is built once for each distinct word of a batch, and all steps run over
arrays of a batch's characters. Noise comes from a hash of the row's key and the
character's place, so a text gets the same samples wherever and whenever it is encoded.
"""

from __future__ import annotations

import os
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from purchase_analytics.llm.common import read_table

# Pieces don't reach over a space or line break, nor over the end of 64 characters without one.
WORD = re.compile(r" [^ \n]{0,63}|\n|[^ \n]{1,64}")
LONGEST = 16
BATCH_CHARS = 400_000
# Characters of known words that a task keeps for its later batches.
KEPT_CHARS = 250_000
FALLBACK = -1

COLUMNS = ("doc_id bigint, sample int, n_tokens bigint, ids array<int>, log_probability double, "
           "log_inclusion double, exact boolean")


STEP = 0x9E3779B97F4A7C15


def noise(seeds: np.ndarray, salt: int) -> np.ndarray:
    """Uniform numbers in (0, 1) that follow from seed and salt alone."""
    x = seeds + np.uint64(salt * STEP % 2 ** 64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    x >>= np.uint64(11)
    return (x.astype(np.float64) + 0.5) / 2 ** 53


class Pieces:
    """The pieces of a model with a probability each, looked up by hash.

    A BPE model ranks its pieces by how early they were merged. Their probabilities are
    taken to fall with the rank (Zipf's law), raised to ``sharpness``: higher values
    favour fewer and more common pieces. Characters without a piece become byte pieces.
    """

    FACTOR = np.uint64(0x5851F42D4C957F2D)

    def __init__(self, model_file: str, sharpness: float = 1.0):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        self.bytes_of = np.full(size, b"", object)
        self.byte_ids = np.zeros(256, np.int32)
        texts, ids = [], []
        for i in range(size):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.bytes_of[i] = bytes([int(piece[3:5], 16)])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                texts.append(piece.replace("▁", " "))
                ids.append(i)
                self.bytes_of[i] = texts[-1].encode()
        prefixes = [self.prefix_hashes(t) for t in texts]
        hashes = np.array([p[-1] for p in prefixes], np.uint64)
        # Whether a hash may belong to the beginning of a longer piece, by its 20 leading bits.
        self.longer = np.zeros(1 << 20, bool)
        self.longer[[h >> 44 for p in prefixes for h in p[:-1]]] = True
        order = np.argsort(hashes)
        self.hashes, self.ids = hashes[order], np.array(ids, np.int32)[order]
        if (self.hashes[1:] == self.hashes[:-1]).any():
            raise ValueError("two pieces of the model have the same hash")
        rank = np.array([-model.get_score(int(i)) for i in self.ids])
        weight = (1 / (np.argsort(np.argsort(rank, kind="stable"), kind="stable") + 10.0)) ** sharpness
        self.weights = weight / weight.sum()
        # The 20 leading bits of a hash lead to the first piece that has them.
        slot = (self.hashes >> np.uint64(44)).astype(np.int64)
        self.most = int(np.bincount(slot).max())
        self.slots = np.full(1 << 20, -1, np.int32)
        self.slots[slot[::-1]] = np.arange(len(slot), dtype=np.int32)[::-1]

    def prefix_hashes(self, text: str) -> list[int]:
        """Hashes of the text's first character, first two characters and so on."""
        values = [0]
        for char in text:
            values.append(((values[-1] + ord(char) + 1) * int(self.FACTOR)) % 2 ** 64)
        return values[1:]

    def find(self, hashes: np.ndarray, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the hashes, with their leading bits in ``slots``, belong to pieces, and to which."""
        piece = self.slots[slots]
        hit = np.flatnonzero(piece >= 0)
        piece, wanted = piece[hit], hashes[hit]
        for _ in range(self.most - 1):
            piece += (self.hashes[piece] < wanted) & (piece + 1 < len(self.hashes))
        same = self.hashes[piece] == wanted
        return hit[same], piece[same]

    def decode(self, ids: list[int] | np.ndarray) -> bytes:
        """The text of a piece sequence in UTF-8, without the space put before it."""
        return b"".join(self.bytes_of[ids].tolist())[1:]


class Lattice:
    """Pieces from each character of distinct words, with the chance of each as the next one.

    A character's pieces stand in a row at ``rows[character]``, one place for each length
    that fits in the rest of the word. Characters equally far from the end of their word
    have rows of equal length, side by side, and are worked out together. Words are added
    at the end, and the last ones can be taken off again.
    """

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        self.places: dict[str, int] = {}
        self.n_chars = self.n_ways = 0
        self.left, self.rows = np.empty(0, np.uint8), np.empty(0, np.int32)
        self.ids, self.upto, self.chances = np.empty(0, np.int32), np.empty(0, np.float32), np.empty(0, np.float32)

    def append(self, name: str, used: int, values: np.ndarray) -> None:
        """Put values behind the ``used`` first ones of an array, with room for more of them."""
        array = getattr(self, name)
        if used + len(values) > len(array):
            array = np.empty((used + len(values)) * 5 // 4, array.dtype)
            array[:used] = getattr(self, name)[:used]
            setattr(self, name, array)
        array[used:used + len(values)] = values

    def take_off(self, words: list[str], n_chars: int, n_ways: int) -> None:
        """Forget the words added since the lattice had these sizes."""
        for word in words:
            del self.places[word]
        self.n_chars, self.n_ways = n_chars, n_ways

    def add(self, words: list[str]) -> None:
        """Work out the pieces of new, distinct words."""
        if not words:
            return
        pieces = self.pieces
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.cumsum(sizes + 1) - sizes - 1
        chars = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        chars += np.uint64(1)
        n = len(chars)
        left = (np.repeat(starts + sizes, sizes + 1) - np.arange(n)).astype(np.uint8)  # characters up to the word's end
        order = np.argsort(left, kind="stable")
        width = np.minimum(left, LONGEST)[order].astype(np.int64)
        ends = np.cumsum(width)
        rows = np.empty(n, np.int64)
        rows[order] = ends - width
        edges = np.concatenate([[0], np.cumsum(np.bincount(left))])
        weights = np.zeros(ends[-1])
        ids = np.full(len(weights), FALLBACK, np.int32)
        at = np.flatnonzero(left)
        single = rows[at]
        hashes = np.zeros(len(at), np.uint64)
        for size in range(1, LONGEST + 1):
            hashes += chars[at + (size - 1)]
            hashes *= pieces.FACTOR
            slots = (hashes >> np.uint64(44)).astype(np.int64)
            hit, piece = pieces.find(hashes, slots)
            place = rows[at[hit]] + (size - 1)
            # The factor keeps products over long words within the range of floats.
            weights[place] = pieces.weights[piece] * 200.0 ** size
            ids[place] = pieces.ids[piece]
            on = np.flatnonzero(pieces.longer[slots] & (left[at] > size))
            at, hashes = at[on], hashes[on]
        weights[single[ids[single] == FALLBACK]] = 2e-4
        # Total weight of all ways from a character to its word's end, nearest to the end first.
        rest = np.ones(n)
        upto = np.empty(len(weights), np.float32)
        for most in range(1, len(edges) - 1):
            at = order[edges[most]:edges[most + 1]]
            if not len(at):
                continue
            wide = min(most, LONGEST)
            part = slice(rows[at[0]], rows[at[0]] + wide * len(at))
            row = weights[part].reshape(-1, wide)
            row *= rest[at[:, None] + np.arange(1, wide + 1)]
            sums = np.cumsum(row, axis=1)
            total = sums[:, -1:].copy()
            rest[at] = total[:, 0]
            row /= total
            # The last possible piece takes what rounding leaves.
            upto[part] = np.where(sums < total, sums / total, 2).ravel()
        self.places.update(zip(words, (starts + self.n_chars).tolist()))
        self.append("left", self.n_chars, left)
        self.append("rows", self.n_chars, rows + self.n_ways)
        for name, values in (("ids", ids), ("upto", upto), ("chances", weights)):
            self.append(name, self.n_ways, values)
        self.n_chars += n
        self.n_ways += len(ids)

    def dense(self, at: np.ndarray) -> np.ndarray:
        """The chances of pieces from some characters, by length; 0 beyond the word's end."""
        size = np.arange(LONGEST)
        inside = size < self.left[at][:, None]
        return np.where(inside, self.chances[np.where(inside, self.rows[at][:, None] + size, 0)], 0)


class Batch:
    """The texts of a batch as one array of characters, with k sampled segmentations."""

    def __init__(self, keys: list, texts: list[str], pieces: Pieces, lattice: Lattice | None = None):
        """``lattice``: words of earlier batches, to which the new ones are added."""
        self.texts = texts
        self.lattice = lattice = lattice or Lattice(pieces)
        words = list(chain.from_iterable(WORD.findall(" " + t) for t in texts if t))
        self.new_words = list(set(words).difference(lattice.places))
        lattice.add(self.new_words)
        word = np.fromiter(map(lattice.places.__getitem__, words), np.int64, len(words))
        sizes = lattice.left[word].astype(np.int64)
        self.word_starts = np.cumsum(sizes) - sizes
        self.row = np.repeat(word - self.word_starts, sizes) + np.arange(sizes.sum())
        lengths = np.array([len(t) + 1 if t else 0 for t in texts], np.int64)
        self.starts = np.cumsum(lengths) - lengths
        self.text = np.repeat(np.arange(len(texts)), lengths)
        self.keys = np.array([xxhash.xxh64_intdigest(str(k)) for k in keys], np.uint64)
        # A character's seed follows from its text's key and its place in the text.
        stride = np.uint64(64 * STEP % 2 ** 64)
        self.seeds = np.repeat(self.keys - self.starts.astype(np.uint64) * stride, lengths)
        self.seeds += np.arange(len(self.text), dtype=np.uint64) * stride
        self.some = lengths > 0

    def walk(self, at: np.ndarray, sizes: np.ndarray, salt: int) -> None:
        """Choose pieces from the characters ``at`` to the end of their words."""
        while len(at):
            row = self.row[at]
            drawn = noise(self.seeds[at], salt).astype(np.float32)
            piece = self.lattice.rows[row]
            size = np.ones(len(at), np.int64)
            longer = np.flatnonzero(self.lattice.upto[piece] <= drawn)
            while len(longer):
                size[longer] += 1
                longer = longer[self.lattice.upto[piece[longer] + size[longer] - 1] <= drawn[longer]]
            sizes[at] = size
            at = (at + size)[self.lattice.left[row] > size]

    def sample(self, k: int):
        """Yield sizes of pieces at their first characters, and per text: drawn, log p, log inclusion."""
        n, texts = len(self.text), len(self.texts)
        lattice = self.lattice
        sizes = np.zeros((k, n), np.uint8)
        # The best noisy value below each way to leave a sample.
        options = np.full((k, n), -np.inf, np.float32)
        # Where a sample's own choices begin, and the pieces that the first of them may not take.
        first = np.zeros((k, texts), np.int64)
        banned = np.zeros((k, texts, LONGEST), bool)
        alive, logs = np.zeros((k, texts), bool), np.zeros((k, texts))
        value = -np.log(-np.log(noise(self.keys, 63)))
        first[0], alive[0] = self.starts, self.some
        self.walk(self.word_starts, sizes[0], 0)
        for i in range(k):
            at = np.flatnonzero(sizes[i])
            text, row = self.text[at], self.row[at]
            share = lattice.chances[lattice.rows[row] + sizes[i, at] - 1].astype(np.float64)
            chance = np.log(np.maximum(share, 1e-30))
            total = np.concatenate([[0.0], np.cumsum(chance)])
            before = total[:-1] - total[np.searchsorted(at, self.starts)][text]
            logs[i] = np.bincount(text, chance, texts)
            # Mass of the other pieces at each choice that this sample made itself.
            others, ways = 1 - share, np.minimum(lattice.left[row], LONGEST)
            start = np.flatnonzero((at == first[i, text]) & alive[i, text])
            free = lattice.dense(row[start]) * ~banned[i, text[start]]
            others[start] = free.sum(axis=1) - share[start]
            ways[start] = (free > 0).sum(axis=1)
            # What lies below exp(-60) of all ways can't win against the ways near the start.
            leaves = np.flatnonzero((before > -60) & (at >= first[i, text]) & alive[i, text] & (ways > 1) & (others > 1e-7))
            key, place = text[leaves], at[leaves]
            delay = (np.log(-np.log(noise(self.seeds[place], 32 + i)))
                     - before[leaves] - np.log(others[leaves]))
            options[i, place] = -np.logaddexp(-value[key], delay)
            best, source, place = self.best(options[:i + 1])
            if i + 1 == k:
                break
            # Keep the source's pieces before the place, leave it there, and go on freely.
            alive[i + 1] = best > -np.inf
            moved = np.flatnonzero(alive[i + 1])
            value, source, place = np.where(alive[i + 1], best, 0), source[moved], place[moved]
            options[source, place] = -np.inf
            origin = np.zeros(texts, np.int64)
            first[i + 1], origin[moved] = -1, source
            first[i + 1, moved] = place
            kept = np.flatnonzero(np.arange(n) < first[i + 1, self.text])
            sizes[i + 1, kept] = sizes[origin[self.text[kept]], kept]
            again = first[source, moved] == place
            banned[i + 1, moved[again]] = banned[source[again], moved[again]]
            banned[i + 1, moved, sizes[source, place].astype(np.int64) - 1] = True
            row = self.row[place]
            upto = np.cumsum(lattice.dense(row) * ~banned[i + 1, moved], axis=1, dtype=np.float64)
            pick = noise(self.seeds[place], 16 + i) * upto[:, -1]
            size = (upto <= pick[:, None]).sum(axis=1) + 1
            sizes[i + 1, place] = size
            inner = (place + size)[lattice.left[row] > size]
            text = self.text[self.word_starts]
            later = self.word_starts[(self.word_starts > first[i + 1, text]) & alive[i + 1, text]]
            self.walk(np.concatenate([inner, later]), sizes[i + 1], i + 1)
        # A segmentation is among the k drawn if its value beats the best one left over.
        for i in range(k):
            rate = np.minimum(logs[i] - best, 700)
            with np.errstate(divide="ignore"):
                inclusion = np.where(rate < -30, rate, np.log(-np.expm1(-np.exp(rate))))
            yield sizes[i], alive[i], logs[i], inclusion

    def best(self, options: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each text the largest option, its sample and its character."""
        top = options.max(axis=0)
        best = np.full(len(self.texts), -np.inf)
        some = np.flatnonzero(self.some)
        best[some] = np.maximum.reduceat(top, self.starts[some]) if len(some) else []
        hits = np.flatnonzero((top == best[self.text]) & (top > -np.inf))
        place = np.zeros(len(self.texts), np.int64)
        place[self.text[hits[::-1]]] = hits[::-1]
        source = options[:, place].argmax(axis=0) if options.shape[1] else np.zeros(len(self.texts), np.int64)
        return best, source, place

    def tokens(self, sizes: np.ndarray, byte_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts in a row, and how many each text has."""
        at = np.flatnonzero(sizes)
        ids, text = self.lattice.ids[self.lattice.rows[self.row[at]] + sizes[at] - 1], self.text[at]
        bare = np.flatnonzero(ids == FALLBACK)
        if len(bare):
            spelt = [(" " + self.texts[t])[p].encode("utf-8", "surrogatepass")
                     for t, p in zip(text[bare].tolist(), (at[bare] - self.starts[text[bare]]).tolist())]
            counts = np.ones(len(ids), np.int64)
            counts[bare] = [len(b) for b in spelt]
            fill = np.repeat(ids == FALLBACK, counts)
            ids, text = np.repeat(ids, counts), np.repeat(text, counts)
            ids[fill] = byte_ids[np.frombuffer(b"".join(spelt), np.uint8)]
        return ids, np.bincount(text, minlength=len(self.texts))


def encode_texts(docs: DataFrame, pieces: Pieces, samples: int = 2) -> DataFrame:
    """``samples`` distinct segmentations of each text, best noisy value first.

    Returns doc_id, sample (from 1), n_tokens, ids, log_probability, log_inclusion (log of
    the chance to be among the samples) and exact: whether the ids decode to the text.
    A text with fewer segmentations gives fewer rows; null and empty texts give one
    row without ids. Rows that repeat doc_id and text get the same samples.
    """
    if not 1 <= samples <= 15:
        raise ValueError("samples must be from 1 to 15")

    def encode(keys, texts, lattice):
        sizes_before = lattice.n_chars, lattice.n_ways
        batch = Batch(keys, texts, pieces, lattice)
        for i, (sizes, drawn, log_p, inclusion) in enumerate(batch.sample(samples)):
            ids, counts = batch.tokens(sizes, pieces.byte_ids)
            rows = np.flatnonzero(drawn | (~batch.some if i == 0 else False))
            ends = np.concatenate([[0], np.cumsum(counts)])
            exact = [pieces.decode(ids[ends[r]:ends[r + 1]]) == texts[r].encode("utf-8", "surrogatepass") for r in rows]
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))
            yield pa.record_batch([
                pa.array([keys[r] for r in rows], pa.int64()), pa.array(np.full(len(rows), i + 1), pa.int32()),
                pa.array(counts[rows]), lists.take(pa.array(rows)), pa.array(log_p[rows]),
                pa.array(np.where(batch.some, inclusion, 0.0)[rows]), pa.array(exact, pa.bool_())],
                names=[c.split()[0] for c in COLUMNS.split(", ")])
        if lattice.n_chars > KEPT_CHARS:
            lattice.take_off(batch.new_words, *sizes_before)

    def run(batches):
        keys, texts, size, lattice = [], [], 0, Lattice(pieces)
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), (t.as_py() for t in batch.column(1))):
                if size + len(text or "") > BATCH_CHARS and keys:
                    yield from encode(keys, texts, lattice)
                    keys, texts, size = [], [], 0
                keys.append(key)
                texts.append(text or "")
                size += len(text or "")
        if keys:
            yield from encode(keys, texts, lattice)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, COLUMNS)


def default_model() -> str:
    """The 32,000-piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def run_sampled_segmentation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two sampled segmentations of each document, with their scores."""
    return encode_texts(read_table(spark, tables_dir, "documents"), Pieces(default_model()))
