"""URL allowlist and blocklist matching using a trie of reversed host labels and path segments.

The trie is broadcast and each lookup traverses it once, so the cost per URL does not grow with the
number of rules and no shuffle is needed.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from storyhour.llm.batches import map_values
from storyhour.llm.documents import packed, unpack_rows

ALLOW, BLOCK = "allow", "block"
# Limit on the total rule text to broadcast (about a million rules).
MAX_RULE_CHARACTERS = 1 << 25

_HOST_AND_PATH_PATTERN = re.compile(r"://([^/?#]*)([^?#]*)")
_USER_OR_PORT_PATTERN = re.compile(r"^.*@|\.?(:\d*)?$", re.DOTALL)
_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


class Rule(NamedTuple):
    """An allow or block rule for URLs on ``host`` or its subdomains with the prefix ``path``."""

    verdict: str
    host: str
    path: str = ""


def build_trie(rules: Sequence[Rule]) -> dict:
    """Build a trie of nested dicts, keyed by ".label" starting at the TLD and then by "segment/".

    A node's ``None`` key maps each rule's path suffix (the part after the last slash) to a tuple
    that represents the rule and sorts by precedence.
    """
    if sum(len(rule.host) + len(rule.path) for rule in rules) > MAX_RULE_CHARACTERS:
        raise ValueError(
            f"rules of over {MAX_RULE_CHARACTERS} characters cannot be broadcast"
        )
    root: dict = {}
    for verdict, host, path in rules:
        if (
            verdict not in (ALLOW, BLOCK)
            or not host
            or "/" in host
            or path[:1] not in ("", "/")
        ):
            raise ValueError(f"not a rule: {verdict} {host!r} {path!r}")
        host = host.translate(_LOWER_ASCII)
        *segments, last_segment = path.split("/")
        node = root
        for key in (
            *_host_to_trie_keys(host),
            *(f"{segment}/" for segment in segments),
        ):
            node = node.setdefault(key, {})
        node_rules = node.setdefault(None, {})
        entry = (len(host + path), len(host), verdict, host + path)
        node_rules[last_segment] = max(entry, node_rules.get(last_segment, entry))
    return root


def apply_url_rules(
    pages: DataFrame, rules: Sequence[Rule], default: str = ALLOW
) -> DataFrame:
    """Add the ``host``, ``path``, best matching ``rule`` (if any) and ``verdict`` for each ``url``.

    The host follows the first "://" and is lowercased; host and path are empty if the URL is null
    or has no "://". The longest matching rule applies, with ties broken by longer host, then block
    over allow. If no rule matches the raw URL, the verdict is looked up after browser-style
    normalization: strip userinfo, port and trailing dot, and default the path to "/". If there is
    still no match, the verdict is ``default``. All rows are preserved, including duplicates.
    """
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(rules))

    def evaluate_url(url: str | None) -> tuple[str, str, str | None, str]:
        url_match = _HOST_AND_PATH_PATTERN.search(url or "")
        host, path = (
            (url_match[1].translate(_LOWER_ASCII), url_match[2])
            if url_match
            else ("", "")
        )
        verdict, rule = _find_best_rule(trie.value, host, path)
        if rule is None:
            verdict, _ = _find_best_rule(
                trie.value, _USER_OR_PORT_PATTERN.sub("", host), path or "/"
            )
        return host, path, rule, verdict or default

    output_columns = ("host", "path", "rule", "verdict")
    schema = ", ".join(f"{name} string" for name in output_columns)
    evaluated = packed(
        pages, result=map_values(make_valid_utf8("url"), schema, evaluate_url)
    )
    return unpack_rows(
        evaluated, **{name: col(f"result.{name}") for name in output_columns}
    )


def _host_to_trie_keys(host: str) -> list[str]:
    return [f".{label}" for label in reversed(host.split("."))]


def _find_best_rule(trie: dict, host: str, path: str) -> tuple[str | None, str | None]:
    return max(_iter_matching_rules(trie, host, path), default=(None, None))[-2:]


def _iter_matching_rules(trie: dict, host: str, path: str) -> Iterator[tuple]:
    segments = path.split("/")
    host_node = trie
    for key in _host_to_trie_keys(host):
        node = host_node = host_node.get(key)
        if host_node is None:
            return
        for segment in segments:
            if node_rules := node.get(None):
                # Iterate over this node's rules or the segment's prefixes, whichever are fewer.
                prefixes = (segment[:length] for length in range(len(segment) + 1))
                for prefix in (
                    node_rules if len(node_rules) <= len(segment) else prefixes
                ):
                    if prefix in node_rules and segment.startswith(prefix):
                        yield node_rules[prefix]
            node = node.get(f"{segment}/")
            if node is None:
                break
