"""Deciding about URLs with many wildcard rules at once.

All rules are packed into one row of bits, a bit for each position in each pattern, over as
many 64-bit words as that takes. Reading a character moves every pattern's state with a
shift and two masks (the Shift-And automaton of Baeza-Yates and Gonnet, with loops for
wildcards), so the work per character doesn't depend on which rules nearly fit. A batch of
URLs advances together, one character of each at a time.

Patterns are matched against a canonical form of the URL: a dot, the lower-cased host, and
the path without query and fragment, as in ``.www.example.com/en/1``. In a pattern ``*`` is
any run of characters within the host or one path segment, ``**`` any run at all, and ``?``
any one byte but a slash.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.llm.texts import unused_names

ONE, LAST = np.uint64(1), np.uint64(63)


@dataclass(frozen=True)
class Rule:
    """`rank` decides between rules that fit: the highest wins, then the earlier one."""

    pattern: str
    verdict: str
    label: str | None = None
    rank: int = 0


def site_rule(verdict: str, site: str) -> Rule:
    """A rule for a host with all its subdomains and a path prefix: ``example.com/en/``; the longest wins."""
    return Rule(f"*.{site}**", verdict, site, len(site))


def read_rules(lines: Iterable[str]) -> list[Rule]:
    """General rules from the lines of a file such as `url_rules.txt`, which explains them. All rank below site rules."""
    rules = []
    for line in lines:
        if not line.strip() or line.startswith("#"):
            continue
        verdict, kind, value = line.split()
        if kind == "host":
            rules += [Rule(f".{value}{path}", verdict, None, -1) for path in ("", "/**")]
        elif kind == "glob":
            rules.append(Rule(value, verdict, None, -2))
        elif kind == "word":
            rules += [Rule(f"*{before}{value}{after}", verdict, None, -3) for before in ".-" for after in ("", "/**", ".**", "-**")]
        else:
            raise ValueError(f"unknown kind of rule: {line.strip()}")
    return rules


#: 64-bit words that the states of URLs matched at once may take, beside a byte for each rule.
STATE_WORDS = 2_000_000


class Automaton:
    """The bit masks of a list of rules."""

    def __init__(self, rules: list[Rule]):
        self.rules = sorted(rules, key=lambda r: -r.rank)
        steps: list[tuple[np.ndarray, np.ndarray]] = []  # for each state: bytes that lead to it, bytes that stay in it
        starts, ends = [], []
        for rule in self.rules:
            starts.append(len(steps))
            steps.append((np.zeros(256, bool), np.zeros(256, bool)))
            for token in re.findall(rb"\*+|[^*]", rule.pattern.encode(), re.S):
                accepted = np.zeros(256, bool)
                if token[:1] == b"*":
                    accepted[:] = True
                    accepted[ord("/")] = len(token) > 1
                    steps[-1][1][:] |= accepted
                elif token == b"?":
                    accepted[:] = True
                    accepted[ord("/")] = False
                    steps.append((accepted, np.zeros(256, bool)))
                else:
                    accepted[token[0]] = True
                    steps.append((accepted, np.zeros(256, bool)))
            ends.append(len(steps) - 1)
        self.width = len(steps) // 64 + 1
        self.enter, self.stay = np.zeros((256, self.width), np.uint64), np.zeros((256, self.width), np.uint64)
        for i, (enter, stay) in enumerate(steps):
            self.enter[:, i // 64] |= enter.astype(np.uint64) << np.uint64(i % 64)
            self.stay[:, i // 64] |= stay.astype(np.uint64) << np.uint64(i % 64)
        self.start = np.zeros(self.width, np.uint64)
        for i in starts:
            self.start[i // 64] |= ONE << np.uint64(i % 64)
        self.ends = np.array(ends, np.int64)

    def first_fits(self, urls: list[bytes]) -> np.ndarray:
        """The number in `rules` of the highest-ranking rule that fits each URL whole, or -1."""
        size = max(1, STATE_WORDS // (self.width + len(self.rules)))
        found = [self._first_fits(urls[at:at + size]) for at in range(0, len(urls), size)]
        return np.concatenate([np.empty(0, np.int64), *found])

    def _first_fits(self, urls: list[bytes]) -> np.ndarray:
        lengths = np.array([len(u) for u in urls], np.int64)
        order = np.argsort(-lengths, kind="stable")
        data = np.frombuffer(b"".join(urls), np.uint8)
        begin = (np.cumsum(lengths) - lengths)[order]
        active = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
        state = np.tile(self.start, (len(urls), 1))
        for at, n in enumerate(active):  # the n longest URLs have a character here
            now, char = state[:n], data[begin[:n] + at]
            moved = now << ONE
            moved[:, 1:] |= now[:, :-1] >> LAST
            state[:n] = (moved & self.enter[char]) | (now & self.stay[char])
        fits = (state[:, self.ends // 64] >> (self.ends % 64).astype(np.uint64)) & ONE == ONE
        best = np.full(len(urls), -1)
        if len(self.rules):
            best[order] = np.where(fits.any(axis=1), fits.argmax(axis=1), -1)
        return best


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both are empty without a ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.length(host) + 1), "^[^?#]*", 0)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit("")), F.coalesce(path, F.lit(""))


def with_url_verdict(pages: DataFrame, rules: list[Rule], url: str = "url", otherwise: str = "allow",
                     into: str = "url_verdict") -> DataFrame:
    """`pages` with a struct column `into`: host, path, rule (its label) and verdict.

    URLs that no rule fits get the verdict `otherwise` and no rule; so do null URLs and those
    without a scheme unless a rule fits an empty host. Every row is judged on its own. Other
    columns stay, whatever their names; one named `into` is replaced.
    """
    built: list[Automaton] = []
    kind = pa.struct([("rule", pa.string()), ("verdict", pa.string())])

    def judge(urls: pa.Array) -> pa.Array:
        if not built:
            built.append(Automaton(rules))
        best = built[0].first_fits([u.encode() for u in urls.to_pylist()])
        fitting = [built[0].rules[i] if i >= 0 else Rule("", otherwise) for i in best]
        return pa.array([(r.label, r.verdict) for r in fitting], type=kind)

    judged = F.arrow_udf(judge, returnType="rule string, verdict string", functionType=F.ArrowUDFType.SCALAR)
    host, path = host_and_path(F.col(url))
    found = pages.withColumn(into, F.struct(host.alias("host"), path.alias("path")))
    verdict = judged.asNondeterministic()(F.concat(F.lit("."), F.col(into)["host"], F.col(into)["path"]))
    [temporary] = unused_names(found, "judged")
    return (found.withColumn(temporary, verdict)
                 .withColumn(into, F.struct(f"{into}.host", f"{into}.path", f"{temporary}.rule", f"{temporary}.verdict"))
                 .drop(temporary))
