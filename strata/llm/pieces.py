"""SentencePiece BPE encoding and decoding with vectorised merge rounds.

Words never merge across the mark that stands for a space, so each distinct word of a batch is
encoded once. The symbols of all new words lie in one flat array. Every round finds the best pair
of each word with a segmented minimum, merges it in all words at once and compacts the array,
until no word has a pair left. Ids and decoded texts equal those of the sentencepiece library for
models without normalisation rules.
"""

import codecs
import re
import sys
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"
NONE = np.iinfo(np.int64).max
#: Distinct words whose ids a task keeps; beyond it the store starts anew.
KNOWN_WORDS = 150_000
#: Words in one flat array; so many fit into a core's cache.
WORDS_AT_ONCE = 10_000
#: Characters of text that are encoded together.
BLOCK_CHARS = 1_000_000


def runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its length says."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


class PieceModel:
    """Symbols, merge pairs and piece texts of one model."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        library = SentencePieceProcessor(model_proto=model)
        size = library.vocab_size()
        names = [library.id_to_piece(i) for i in range(size)]
        self.end, self.unknown = library.eos_id(), library.unk_id()
        special = [library.is_control(i) or library.is_unknown(i) for i in range(size)]
        self.byte_ids = {int(name[3:5], 16): i for i, name in enumerate(names) if library.is_byte(i)}
        normal = {name: i for i, name in enumerate(names) if not special[i] and not library.is_byte(i)}
        #: Symbols are piece ids, then characters that occur in pieces but are none themselves.
        self.symbols = dict(normal)
        for char in sorted({char for name in normal for char in name} - normal.keys()):
            self.symbols[char] = size + len(self.symbols)
        self.chars = {char: i for char, i in self.symbols.items() if len(char) == 1}
        # By code point; characters outside all pieces are kept as negative code points.
        self.symbol_of = -1 - np.arange(sys.maxunicode + 1)
        self.symbol_of[[ord(char) for char in self.chars]] = list(self.chars.values())
        self.radix = size + len(self.symbols) + 1
        order = {name: rank for rank, name in enumerate(sorted(normal, key=lambda name: -library.get_score(normal[name])))}
        pairs = {}
        for name in normal:
            for cut in range(1, len(name)):
                left, right = self.symbols.get(name[:cut]), self.symbols.get(name[cut:])
                if left is not None and right is not None:
                    pairs[left * self.radix + right] = (order[name], normal[name])
        self.keys = np.array(sorted(pairs), np.int64)
        self.ranks = np.array([pairs[key][0] for key in self.keys.tolist()], np.int64)
        self.merged = np.full(len(order), -1, np.int64)
        self.merged[self.ranks] = [pairs[key][1] for key in self.keys.tolist()]
        # A piece that is part of a better ranked one must be merged one at a time.
        best = np.full(self.radix, NONE)
        np.minimum.at(best, self.keys // self.radix, self.ranks)
        np.minimum.at(best, self.keys % self.radix, self.ranks)
        self.alone = np.zeros(len(order), bool)
        self.alone[self.ranks] = best[self.merged[self.ranks]] < self.ranks
        self.texts = [b"" if library.is_control(i) else b" \xe2\x81\x87 " if library.is_unknown(i)
                      else bytes([int(name[3:5], 16)]) if library.is_byte(i) else name.replace(SPACE, " ").encode()
                      for i, name in enumerate(names)]
        self.text_bytes = np.frombuffer(b"".join(self.texts), np.uint8)
        self.text_sizes = np.array([len(text) for text in self.texts], np.int64)
        self.text_starts = np.cumsum(self.text_sizes) - self.text_sizes
        self.spaced = [not special[i] and name.startswith(SPACE) for i, name in enumerate(names)]
        self.control = np.array([library.is_control(i) for i in range(size)])

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * self.radix + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where((self.keys[at] == keys) & (left >= 0) & (right >= 0), self.ranks[at], NONE)

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word as numbers of 32 bits; a word starts with its space marks."""
        text = "".join(words)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self.symbol_of[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
        word = np.repeat(np.arange(len(words)), lengths)
        done_symbols, done_words = [], []
        # ranks[i] belongs to the pair of symbols i and i + 1.
        ranks = np.full(len(symbols), NONE)
        inside = np.flatnonzero(word[:-1] == word[1:])
        ranks[inside] = self.pair_ranks(symbols[inside], symbols[inside + 1])
        while len(symbols):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            sizes = np.diff(starts, append=len(word))
            best = np.minimum.reduceat(ranks, starts)
            ended = np.repeat(best == NONE, sizes)
            best = np.repeat(best, sizes)
            if ended.any():
                done_symbols.append(symbols[ended])
                done_words.append(word[ended])
                going = ~ended
                symbols, word, ranks, best = symbols[going], word[going], ranks[going], best[going]
                if not len(symbols):
                    break
            at = np.flatnonzero(ranks == best)
            # Overlapping equal pairs merge from the left: every second one of a run.
            order = np.arange(len(at))
            run_start = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, order, 0))
            leftmost = np.diff(word[at], prepend=-1) != 0
            at = at[np.where(self.alone[ranks[at]], leftmost, (order - run_start) % 2 == 0)]
            symbols[at] = self.merged[ranks[at]]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            symbols, word, ranks = symbols[keep], word[keep], ranks[keep]
            at = at - np.arange(len(at))
            changed = np.concatenate([at, at[at > 0] - 1])
            inner = changed[changed < len(symbols) - 1]
            inner = inner[word[inner] == word[inner + 1]]
            ranks[changed] = NONE
            ranks[inner] = self.pair_ranks(symbols[inner], symbols[inner + 1])
        symbols, word = np.concatenate(done_symbols or [symbols]), np.concatenate(done_words or [word])
        ids, sizes = self.all_ids(symbols[np.argsort(word, kind="stable")])
        ends = 4 * np.cumsum(np.bincount(np.repeat(np.sort(word), sizes), minlength=len(words)))
        data = ids.astype(np.int32).tobytes()
        return [data[start:end] for start, end in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def all_ids(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of ``symbols``, and how many each has: more than one where bytes spell a character that is no piece."""
        odd = np.flatnonzero((symbols < 0) | (symbols >= len(self.texts)))
        chars, which = np.unique(symbols[odd], return_inverse=True)
        spelled = [self.spelled(symbol) for symbol in chars.tolist()]
        lengths = np.array([len(ids) for ids in spelled], np.int64)
        sizes = np.ones(len(symbols), np.int64)
        sizes[odd] = lengths[which]
        result = np.repeat(symbols, sizes)
        result[runs((np.cumsum(sizes) - sizes)[odd], sizes[odd])] = np.array(
            [i for ids in spelled for i in ids], np.int64)[runs((np.cumsum(lengths) - lengths)[which], sizes[odd])]
        return result, sizes

    def spelled(self, symbol: int) -> list[int]:
        """The ids of the bytes of a character that is no piece."""
        char = chr(-1 - symbol) if symbol < 0 else next(c for c, i in self.chars.items() if i == symbol)
        return [self.byte_ids[byte] for byte in char.encode()] if self.byte_ids else [self.unknown]


@lru_cache(maxsize=2)
def piece_model(model: bytes) -> PieceModel:
    return PieceModel(model)


def split_words(text: str) -> list[str]:
    """The words of ``text``, each with the spaces before it; the text gets a leading space."""
    if not text:
        return []
    text = text.replace(SPACE, " ")
    if "  " in text or text[0] == " " or text[-1] == " ":
        return re.findall(" +[^ ]*", " " + text)
    return [" " + word for word in text.split(" ")]


class Encoder:
    """Encodes texts, remembering the ids of the words it has met."""

    def __init__(self, model: PieceModel):
        self.model, self.known, self.end = model, {}, np.int32(model.end).tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        split = [split_words(text) for text in texts]
        words = set().union(*split)
        new = [word for word in words if word not in self.known]
        if len(new) + len(self.known) > KNOWN_WORDS:
            # Frequent words are among those that are just needed.
            self.known = {word: self.known[word] for word in words if word in self.known}
        for start in range(0, len(new), WORDS_AT_ONCE):
            some = new[start:start + WORDS_AT_ONCE]
            self.known.update(zip(some, self.model.encode_words([word.replace(" ", SPACE) for word in some])))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, words)) + self.end, np.int32) for words in split]


def blocks(texts: pa.Array) -> Iterator[list[str]]:
    """The texts (null: empty) in lists of about BLOCK_CHARS characters."""
    block, chars = [], 0
    for text in texts:
        block.append(text.as_py() or "")
        chars += len(block[-1])
        if chars >= BLOCK_CHARS:
            yield block
            block, chars = [], 0
    yield block


def encode(text: Column, model: bytes) -> Column:
    """The ids of ``text`` as an array of int, with the end id last; a null text counts as empty."""

    @F.arrow_udf("array<int>")
    def ids_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(piece_model(model))
        for batch in batches:
            ids = [row for block in blocks(batch) for row in encoder.encode(block)]
            offsets = np.concatenate([[0], np.cumsum([len(row) for row in ids])]).astype(np.int32)
            yield pa.ListArray.from_arrays(offsets, np.concatenate(ids or [np.zeros(0, np.int32)]))

    return ids_of(text)


def decode_error(error: UnicodeDecodeError) -> tuple[str, int]:
    """One replacement character for each byte that is no part of a character."""
    return "�" * (error.end - error.start), error.end


codecs.register_error("bytewise", decode_error)


def decode_ids(model: PieceModel, ids: np.ndarray) -> str:
    """The text of ``ids``: the first space is the one that encoding added.

    Control ids are skipped, also between the bytes of one character.
    """
    ids = ids[~model.control[ids]]
    text = model.text_bytes[runs(model.text_starts[ids], model.text_sizes[ids])].tobytes().decode("utf-8", "bytewise")
    return text[1:] if len(ids) and model.spaced[ids[0]] else text


def decode(ids: Column, model: bytes) -> Column:
    """The text of an array of ids; null for a null array."""

    @F.arrow_udf("string")
    def text_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = piece_model(model)
        for batch in batches:
            yield pa.array([None if row is None else decode_ids(pieces, row) for row in
                            (row.values.to_numpy(zero_copy_only=False) if row.is_valid else None for row in batch)], pa.string())

    return text_of(ids)


def round_trip(text: Column, model: bytes) -> Column:
    """The ids of ``text`` and the text that they decode to, in one pass: ``struct<ids, decoded>``.

    It gives what :func:`decode` makes of :func:`encode`, with one Python worker and one model a task.
    """

    @F.arrow_udf("struct<ids array<int>, decoded string>")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = piece_model(model)
        encoder = Encoder(pieces)
        for batch in batches:
            ids, sizes, decoded = [np.zeros(0, np.int32)], [0], []
            for block in blocks(batch):
                for row in encoder.encode(block):
                    ids.append(row)
                    sizes.append(len(row))
                    decoded.append(decode_ids(pieces, row))
            lists = pa.ListArray.from_arrays(np.cumsum(sizes).astype(np.int32), np.concatenate(ids))
            yield pa.StructArray.from_arrays([lists, pa.array(decoded, pa.string())], ["ids", "decoded"])

    return both(text)


def read_model(spark: SparkSession, path: str) -> bytes:
    """A model file by any path that Spark reads; it travels to the tasks with the functions."""
    return bytes(spark.read.format("binaryFile").load(path).select("content").head()[0])
