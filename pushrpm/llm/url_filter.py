"""URL rules looked up in a sorted array of digests.

A rule is a host and the start of a path, such as ``example.com/en/``, with a
verdict. The rules' 64-bit hashes are kept in one sorted array, which tasks
map into memory and probe by binary search for a whole batch of URLs at once.
The rules' full texts lie beside it, so two texts with one hash are told apart.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pushrpm.llm.text_columns import lower_ascii

ALLOW, BLOCK = "allow", "block"


def digest(rule: str) -> int:
    return xxhash.xxh64_intdigest(rule.encode())


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://`` or for null."""
    def part(n: int) -> Column:
        return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", n)

    return lower_ascii(part(1)), part(2)


@dataclass(frozen=True)
class DigestArray:
    """The rules as arrays: sorted hashes, where each text ends, all texts, and which rules block."""

    hashes: np.ndarray
    ends: np.ndarray
    texts: np.ndarray
    blocks: np.ndarray
    hash_text: Callable[[str], int] = digest

    @classmethod
    def of(cls, rules: Iterable[tuple[str, str]], hash_text: Callable[[str], int] = digest) -> DigestArray:
        """From pairs of a verdict and a rule; a later verdict on the same rule replaces an earlier one."""
        verdicts = {rule: verdict for verdict, rule in rules}
        ordered = sorted(verdicts, key=lambda rule: (hash_text(rule), rule))
        encoded = [rule.encode() for rule in ordered]
        return cls(np.array([hash_text(rule) for rule in ordered], np.uint64),
                   np.cumsum([len(x) for x in encoded], dtype=np.int64),
                   np.frombuffer(b"".join(encoded), np.uint8),
                   np.array([verdicts[rule] == BLOCK for rule in ordered], bool), hash_text)

    def text(self, i: int) -> str:
        start = self.ends[i - 1] if i else 0
        return bytes(self.texts[start:self.ends[i]]).decode()

    @cached_property
    def path_lengths(self) -> list[int]:
        """The lengths that the rules' paths have, in characters; only these are probed."""
        return sorted({len(text) - text.find("/") for text in map(self.text, range(len(self.ends)))})

    def candidates(self, host: str, path: str) -> list[str]:
        """Every rule that would fit, the longest first."""
        labels = host.split(".")
        hosts = [".".join(labels[i:]) for i in range(len(labels))]
        fits = [h + path[:n] for h in hosts for n in self.path_lengths if n <= len(path)]
        return sorted(fits, key=len, reverse=True)

    def longest_rules(self, hosts: Iterable[str], paths: Iterable[str]) -> list[int]:
        """For each URL the position of the longest rule that fits, or -1."""
        probes = [self.candidates(h, p) for h, p in zip(hosts, paths, strict=True)]
        hashes = np.array([self.hash_text(x) for row in probes for x in row], np.uint64)
        first = np.searchsorted(self.hashes, hashes, "left")
        last = np.searchsorted(self.hashes, hashes, "right")
        found, at = [], 0
        for row in probes:
            hits = (i for k, text in enumerate(row) for i in range(first[at + k], last[at + k])
                    if self.text(i) == text)
            found.append(next(hits, -1))
            at += len(row)
        return found

    def save(self, prefix: str) -> list[str]:
        """Write one file per array, for :meth:`load` to map."""
        paths = [f"{prefix}-{name}.npy" for name in ("hashes", "ends", "texts", "blocks")]
        for path, array in zip(paths, (self.hashes, self.ends, self.texts, self.blocks), strict=True):
            np.save(path, array)
        return paths

    @classmethod
    def load(cls, paths: list[str]) -> DigestArray:
        return cls(*(np.load(path, mmap_mode="r") for path in paths))


_open_arrays: dict[str, DigestArray] = {}


def match_urls(spark: SparkSession, urls: DataFrame, rules: Iterable[tuple[str, str]],
               url: str = "url") -> DataFrame:
    """``urls`` with ``host``, ``path``, ``rule`` and ``verdict``.

    A rule fits its host and all subdomains if the path starts with the rule's
    path; the longest fitting rule decides. A URL that no rule fits gets a null
    rule and is allowed: the list names what to block. A null URL has an empty
    host and path. Columns with the added names are replaced.

    Spark ships the arrays to each executor once, which maps them from its own
    copy, so a batch touches only the pages that its probes reach.
    """
    folder = tempfile.mkdtemp(prefix="url-rules-")
    files = DigestArray.of(rules).save(os.path.join(folder, uuid.uuid4().hex))
    for file in files:
        spark.sparkContext.addFile(file)
    names = [os.path.basename(file) for file in files]

    @F.pandas_udf("rule string, verdict string")
    def judge(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        if names[0] not in _open_arrays:
            _open_arrays[names[0]] = DigestArray.load([SparkFiles.get(name) for name in names])
        array = _open_arrays[names[0]]
        found = array.longest_rules(hosts, paths)
        return pd.DataFrame({
            "rule": [array.text(i) if i >= 0 else None for i in found],
            "verdict": [BLOCK if i >= 0 and array.blocks[i] else ALLOW for i in found]})

    host, path = url_parts(F.col(url))
    return (urls.withColumns({"host": host, "path": path})
            .withColumn("_judged", judge("host", "path"))
            .withColumns({"rule": F.col("_judged.rule"), "verdict": F.col("_judged.verdict")})
            .drop("_judged"))
