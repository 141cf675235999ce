"""URL parsing and matching against manually defined allow/block rules."""

import string
from collections.abc import Collection, Iterable
from typing import Literal, NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    substring_index,
    translate,
    when,
)

from tidebook.llm.columns import null_to_empty

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"

# Common multi-label public suffixes. Top-level domains are always suffixes and need no entry.
COMPOUND_SUFFIXES = (
    "ac.jp",
    "ac.uk",
    "blogspot.com",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "edu.au",
    "github.io",
    "gov.uk",
    "org.au",
    "org.uk",
)


class UrlRule(NamedTuple):
    """An allow/block rule for URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The host and the path, as in ``example.com/en/``."""
        return self.host + self.path


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, or an empty string if there is none.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``.
    """
    host = regexp_extract(null_to_empty(url), _HOST_AND_PATH, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return regexp_extract(null_to_empty(url), _HOST_AND_PATH, 2)


def parse_host(host: Column, suffixes: Collection[str]) -> dict[str, Column]:
    """Parse a host into ``site``, registered ``domain`` and public ``suffix``.

    ``site`` excludes user info, port and trailing dot. An IP address is its own domain and has
    an empty suffix.
    """
    site = regexp_replace(host, r"^.*@|\.?(:[0-9]*)?$", "")
    suffix_label_count = lit(1)
    for label_count in sorted({suffix.count(".") + 1 for suffix in suffixes}):
        candidates = [
            suffix for suffix in suffixes if suffix.count(".") + 1 == label_count
        ]
        has_known_suffix = substring_index(site, ".", -label_count).isin(candidates)
        suffix_label_count = when(has_known_suffix, label_count).otherwise(
            suffix_label_count
        )

    def get_last_labels(count: Column) -> Column:
        return call_function("substring_index", site, lit("."), -count)

    is_ip_address = site.rlike(r"^([0-9.]+$|\[)")
    return {
        "site": site,
        "domain": when(is_ip_address, site).otherwise(
            get_last_labels(suffix_label_count + 1)
        ),
        "suffix": when(is_ip_address, "").otherwise(
            get_last_labels(suffix_label_count)
        ),
    }


def match_longest_rule(host: Column, path: Column, rules: Iterable[UrlRule]) -> Column:
    """Return the longest matching rule's ``name`` and ``verdict``, or null. Block wins ties."""
    best_match = lit(None).cast("struct<name: string, verdict: string>")
    for rule in sorted(rules, key=lambda rule: (len(rule.name), rule)):
        matches = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        result = struct(
            lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")
        )
        best_match = when(matches, result).otherwise(best_match)
    return best_match
