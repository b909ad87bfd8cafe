"""URL parsing and allow/block rule matching."""

import string
from collections.abc import Iterable
from dataclasses import asdict, dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract, struct, translate, when

from rowtide.functions.columns import ColumnOrName

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"


def extract_host(url: ColumnOrName) -> Column:
    """Extract the host, after the first ``://`` and up to ``/``, ``?`` or ``#``, lowercasing A-Z. Empty if absent."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: ColumnOrName) -> Column:
    """Extract the path, after the host and up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def extract_query(url: ColumnOrName) -> Column:
    """Extract the query string up to ``#``, without the leading ``?``."""
    return _extract_url_part(url, 3)


def _extract_url_part(url: ColumnOrName, group: int) -> Column:
    return coalesce(regexp_extract(url, _URL_PATTERN, group), lit(""))


@dataclass(frozen=True)
class Rule:
    """A verdict for a ``pattern`` such as ``example.com/en/``: that host and its subdomains, below that path."""

    verdict: str
    pattern: str

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict}")

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches the host and path."""
        domain, slash, path_prefix = self.pattern.partition("/")
        return ((host == domain) | host.endswith(f".{domain}")) & path.startswith(
            slash + path_prefix
        )


def longest_matching_rule(rules: Iterable[Rule], host: Column, path: Column) -> Column:
    """Return the ``pattern`` and ``verdict`` of the longest matching rule, or null. Ties go to the first rule."""
    matches = [
        when(
            rule.fits(host, path),
            struct(*(lit(value).alias(name) for name, value in asdict(rule).items())),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.pattern))
    ]
    return coalesce(
        *matches, lit(None).cast("struct<verdict: string, pattern: string>")
    )
