"""URL rules with wildcards, all matched at once by a bit-parallel automaton.

Every rule is a glob over a canonical URL: a dot, the host, then the path. ``*`` stands for any
characters but a slash, ``**`` for any characters. The states of all rules' automata are packed
into the bits of a few 64-bit words, and one shift and a few masks per character advance all
rules for all URLs of a batch (the Shift-And method with self-loops for the wildcards).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.common import ascii_lower

WORD = 64


@dataclass(frozen=True)
class Rule:
    """``place`` is a host followed by the start of a path, such as ``example.net/en/``."""

    verdict: str
    place: str

    def glob(self) -> str:
        """The rule's host and all of its subdomains, with every path that starts with the rule's."""
        return f"*.{self.place}**"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of ``url``; both empty when it is null or has no ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    whole = F.coalesce(url, F.lit(""))
    return ascii_lower(F.regexp_extract(whole, parts, 1)), F.regexp_extract(whole, parts, 2)


class GlobAutomaton:
    """The packed automaton of several globs; ``first_match`` gives the first one that fits a text."""

    def __init__(self, globs: list[str]):
        steps, loops, starts, ends = [], [], [], []
        for glob in globs:
            starts.append(len(steps))
            steps.append(None)
            loops.append("")
            text, i = glob.encode(), 0
            while i < len(text):
                if text[i:i + 1] == b"*":
                    wide = text[i:i + 2] == b"**"
                    loops[-1] = "**" if wide or loops[-1] == "**" else "*"
                    i += 2 if wide else 1
                else:
                    steps.append(text[i])
                    loops.append("")
                    i += 1
            ends.append(len(steps) - 1)
        self.words = -(-max(1, len(steps)) // WORD)
        #: By byte: the states that are entered with it, and those that stay active over it.
        self.enter = np.zeros((256, self.words), np.uint64)
        self.stay = np.zeros((256, self.words), np.uint64)
        for state, (byte, loop) in enumerate(zip(steps, loops)):
            word, bit = state // WORD, np.uint64(1 << (state % WORD))
            if byte is not None:
                self.enter[byte, word] |= bit
            if loop:
                self.stay[:, word] |= bit
                if loop == "*":
                    self.stay[ord("/"), word] &= ~bit
        self.initial = np.zeros(self.words, np.uint64)
        for state in starts:
            self.initial[state // WORD] |= np.uint64(1 << (state % WORD))
        self.ends = [(state // WORD, np.uint64(1 << (state % WORD))) for state in ends]

    def first_match(self, texts: list[bytes]) -> np.ndarray:
        """For each text the number of the first glob that fits all of it, or -1."""
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        order = np.argsort(-lengths, kind="stable")
        data = np.frombuffer(b"".join(texts), np.uint8)
        offsets = np.concatenate([[0], np.cumsum(lengths)])[:-1][order]
        falling = -lengths[order]
        active = np.tile(self.initial, (len(texts), 1))
        for position in range(int(lengths.max(initial=0))):
            # Texts are sorted by length, so those that go on are the first ones.
            live = int(np.searchsorted(falling, -position, "left"))
            byte = data[offsets[:live] + position]
            now = active[:live]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(WORD - 1)
            active[:live] = (moved & self.enter[byte]) | (now & self.stay[byte])
        found = np.full(len(texts), -1, np.int64)
        for number in range(len(self.ends) - 1, -1, -1):
            word, bit = self.ends[number]
            found[(active[:, word] & bit) != 0] = number
        result = np.empty_like(found)
        result[order] = found
        return result


def judge_urls(pages: DataFrame, rules: list[Rule], id_column: str = "page_id", url_column: str = "url",
               default: str = "allow") -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages``.

    Of the rules that fit, the longest decides, and of equally long ones the first in ``rules``;
    ``rule`` is null and ``verdict`` is ``default`` when none fits. A null URL, or one without
    ``://``, has an empty host and path, which no rule fits. Other columns are ignored.
    """
    ranked = sorted(rules, key=lambda rule: -len(rule.place))
    automaton = GlobAutomaton([rule.glob() for rule in ranked])

    @F.pandas_udf("int")
    def match(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(automaton.first_match([url.encode("utf-8", "surrogatepass") for url in batch]))

    host, path = host_and_path(F.col(url_column))
    judged = (pages.select(F.col(id_column).alias("page_id"), host.alias("host"), path.alias("path"))
              .withColumn("match", match(F.concat(F.lit("."), "host", "path"))))
    names = F.array(*[F.lit(rule.place) for rule in ranked]) if ranked else F.array().cast("array<string>")
    verdicts = F.array(*[F.lit(rule.verdict) for rule in ranked]) if ranked else F.array().cast("array<string>")
    return judged.select("page_id", "host", "path", F.get(names, "match").alias("rule"),
                         F.coalesce(F.get(verdicts, "match"), F.lit(default)).alias("verdict"))
