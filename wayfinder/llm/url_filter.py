"""URL filter: allow and block rules in a trie, the longest matching rule decides."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: The most rules that are sent to every executor (about 200 bytes each).
MAX_RULES = 2_000_000


class Rule(NamedTuple):
    verdict: str  # allow or block
    host: str
    path: str  # with its leading slash


class _Node:
    __slots__ = ("below", "path", "rule")

    def __init__(self) -> None:
        self.below: dict[str, _Node] = {}  # by the next host label to the left, or path segment
        self.path: _Node | None = None  # where the rules for this host have their paths
        self.rule: Rule | None = None


def _segments(path: str) -> list[str]:
    """``/en/12`` as ``/``, ``en/``, ``12``."""
    return re.findall(r"[^/]*/|[^/]+", path)


class RuleTrie:
    """Rules by reversed host labels, then by path segments.

    A rule fits its host and every subdomain when the path starts with the rule's.  The rule
    with the most host labels wins, then the one with the longest path; of equal rules that
    disagree, block wins.
    """

    def __init__(self, rules: list[Rule], max_rules: int = MAX_RULES):
        if len(rules) > max_rules:
            raise ValueError(f"{len(rules)} rules; at most {max_rules} are sent to every executor")
        self.root = _Node()
        for rule in rules:
            if rule.verdict not in ("allow", "block") or not rule.path.startswith("/"):
                raise ValueError(f"not a rule: {rule}")
            node = self.root
            for label in reversed(rule.host.lower().split(".")):
                node = node.below.setdefault(label, _Node())
            node.path = node.path or _Node()
            node = node.path
            for segment in _segments(rule.path):
                node = node.below.setdefault(segment, _Node())
            if node.rule is None or rule.verdict == "block":
                node.rule = rule

    def find(self, host: str, path: str) -> Rule | None:
        node, best = self.root, None
        for label in reversed(host.split(".")):
            node = node.below.get(label)
            if node is None:
                break
            if node.path is not None:
                best = self._longest(node.path, path) or best
        return best

    @staticmethod
    def _longest(node: _Node, path: str) -> Rule | None:
        best = None
        for segment in _segments(path):
            # A rule's last segment may stop anywhere inside the url's.
            for cut in range(1, len(segment) if len(node.below) else 0):
                part = node.below.get(segment[:cut])
                if part is not None and part.rule is not None:
                    best = part.rule
            node = node.below.get(segment)
            if node is None:
                break
            best = node.rule or best
        return best


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (after the first ``://``, A-Z in lower case) and path; empty without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, i), F.lit("")) for i in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def judge(spark: SparkSession, host: Column, path: Column, rules: list[Rule],
          otherwise: str = "allow") -> Column:
    """A struct of the deciding rule as text (null when none fits) and the verdict."""
    shared = spark.sparkContext.broadcast(RuleTrie(rules))

    @F.arrow_udf("rule string, verdict string")
    def judged(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        trie = shared.value
        for hosts, paths in batches:
            found = [trie.find(h or "", p or "") for h, p in zip(hosts.to_pylist(), paths.to_pylist())]
            yield pa.StructArray.from_arrays(
                [pa.array([r and r.host + r.path for r in found], pa.string()),
                 pa.array([r.verdict if r else otherwise for r in found], pa.string())],
                ["rule", "verdict"],
            )

    return judged(host, path)
