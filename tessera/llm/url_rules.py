"""Allow and block rules for page addresses, all matched in one pass over each address.

Every rule is a glob, ``host/path`` with ``*`` for any run of characters of the host or
the path and ``?`` for one. All globs together form one Shift-And automaton: each position
of each glob is a bit, packed into as many 64-bit words as needed, and one character of an
address moves all globs of all addresses of a batch at once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class Rule(NamedTuple):
    """A verdict for a domain with all its subdomains, where the path starts with the rule's."""

    verdict: str
    prefix: str


#: The most specific (longest) rule that fits decides.
DOMAIN_RULES = (
    Rule("allow", "org/"),
    Rule("block", "example.org/es/"),
    Rule("block", "example.org/en/1"),
    Rule("allow", "com/fr/"),
    Rule("block", "com/de/"),
)

#: Names of link farms and pill shops; blocked where no domain rule fits. Hosts are read with
#: a dot before them, so ``*.spam-*`` fits any label that starts with ``spam-``.
BLOCKED_GLOBS = ("*.spam-*/*", "*.cheap-*/*", "*.casino-*/*")

_BETWEEN = 0x110000  # stands between host and path; no character has this code


class ShiftAnd:
    """The automaton of several globs; :meth:`fits` says which of them match whole addresses."""

    def __init__(self, globs: Sequence[str]):
        literals, loops, accepts, bit = [], [], [], 0
        starts = []
        for glob in globs:
            host, _, path = glob.partition("/")
            starts.append(bit)
            for symbol in [*map(ord, host), _BETWEEN, *map(ord, "/" + path)]:
                if symbol == ord("*"):
                    loops.append(bit)
                else:
                    bit += 1
                    literals.append((bit, symbol))
            accepts.append(bit)
            bit += 1
        self.words = bit // 64 + 1
        self.alphabet = np.unique([symbol for _, symbol in literals] + [_BETWEEN])
        self.masks = np.zeros((len(self.alphabet) + 1, self.words), np.uint64)  # the last is any other character
        for place, symbol in literals:
            if symbol == ord("?"):
                self.masks[np.append(self.alphabet != _BETWEEN, True)] |= self._bits([place])
            else:
                self.masks[np.searchsorted(self.alphabet, symbol)] |= self._bits([place])
        self.start, self.loop, self.accepts = self._bits(starts), self._bits(loops), accepts

    def _bits(self, places: Sequence[int]) -> np.ndarray:
        out = np.zeros(self.words, np.uint64)
        for place in places:
            out[place // 64] |= np.uint64(1 << place % 64)
        return out

    def fits(self, hosts: Sequence[str], paths: Sequence[str]) -> np.ndarray:
        """A row for each address, a column for each glob."""
        texts = [np.frombuffer(f".{h}\0{p}".encode("utf-32-le", "surrogatepass"), np.uint32) for h, p in zip(hosts, paths)]
        between = np.array([len(h) + 1 for h in hosts], np.int64)
        sizes = np.array([len(t) for t in texts], np.int64)
        order = np.argsort(-sizes, kind="stable")
        begins = np.cumsum(sizes) - sizes
        codes = np.concatenate(texts).astype(np.int64) if texts else np.zeros(0, np.int64)
        codes[begins + between] = _BETWEEN
        symbols = np.searchsorted(self.alphabet, codes)
        symbols[self.alphabet[np.minimum(symbols, len(self.alphabet) - 1)] != codes] = len(self.alphabet)
        begins, sizes, between = begins[order], sizes[order], between[order]
        state = np.tile(self.start, (len(texts), 1))
        for at in range(int(sizes[0]) if len(sizes) else 0):
            left = int(np.searchsorted(-sizes, -at, "left"))  # addresses longer than ``at``
            now = state[:left]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            moved &= self.masks[symbols[begins[:left] + at]]
            now &= self.loop * (between[:left] != at)[:, None].astype(np.uint64)
            now |= moved
        out = np.empty((len(texts), len(self.accepts)), bool)
        for k, place in enumerate(self.accepts):
            out[order, k] = state[:, place // 64] >> np.uint64(place % 64) & np.uint64(1)
        return out


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty for null or without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return (
        F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), upper, upper.lower()),
        F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1),
    )


def judge_urls(
    pages: DataFrame, rules: Sequence[Rule] = DOMAIN_RULES, blocked: Sequence[str] = BLOCKED_GLOBS
) -> DataFrame:
    """One row per page: ``page_id, host, path, rule, verdict, blocked_by``.

    ``rule`` is the longest domain rule that fits (of equally long ones the first), else null;
    its verdict holds. Other pages are blocked if a glob of ``blocked`` fits (``blocked_by``
    names the first) and allowed otherwise, and so are null, empty and relative addresses,
    whose host and path are empty. Repeated pages have a row each; other columns are ignored.
    """
    rules = sorted(rules, key=lambda r: -len(r.prefix))
    automaton = ShiftAnd([f"*.{r.prefix}*" for r in rules] + list(blocked))

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fits = automaton.fits(batch.column("host").to_pylist(), batch.column("path").to_pylist())
            rule, glob = fits[:, : len(rules)], fits[:, len(rules) :]
            chosen = [rules[row.argmax()] if row.any() else None for row in rule]
            hits = [blocked[row.argmax()] if row.any() else None for row in glob]
            verdicts = [r.verdict if r else "block" if g else "allow" for r, g in zip(chosen, hits)]
            columns = [
                pa.array([r and r.prefix for r in chosen], pa.string()),
                pa.array(verdicts, pa.string()),
                pa.array([None if r else g for r, g in zip(chosen, hits)], pa.string()),
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=schema.names)

    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    decided = [T.StructField(name, T.StringType()) for name in ("rule", "verdict", "blocked_by")]
    schema = T.StructType([*parts.schema, *decided])
    return parts.mapInArrow(judged, schema)


def judge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every page's address."""
    return judge_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"))
