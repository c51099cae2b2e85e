"""Allow or block pages by URL, applying host and path rules first and then a blocklist of individual URLs.

The blocklist may be far too large to broadcast. A blocked Bloom filter rules out most pages without a shuffle, and
only candidate matches are shuffled into an exact hash join, which removes the filter's false positives.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.bloom import BITS_PER_KEY, with_membership_flag
from tillroll.llm.frames import with_struct_fields
from tillroll.llm.words import ascii_lower, null_to_empty
from tillroll.session import materialize

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Query parameters that only track the traffic source.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_[a-z]+|fbclid|gclid|msclkid|ref)(=|$)"


@dataclass(frozen=True)
class UrlRule:
    """Assigns ``verdict`` to URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK) or self.host != self.host.lower():
            raise ValueError(
                f"a rule needs the verdict {ALLOW} or {BLOCK}, and its host in lower case"
            )


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased text from the first ``://`` to ``/``, ``?`` or ``#``; empty without ``://``."""
    return ascii_lower(F.regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, 1))


def extract_path(url: Column) -> Column:
    """Extract the text after the host up to ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, 2)


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    The scheme, user info, ``www.``, default port, index file, trailing slash, tracking parameters and fragment are
    removed, and the remaining query parameters are sorted.
    """
    url = F.trim(url)
    host = F.regexp_replace(extract_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?\z", "")
    path = F.regexp_replace(
        F.regexp_replace(extract_path(url), "/{2,}", "/"),
        r"/(index\.(html?|php))?\z",
        "",
    )
    raw_params = F.split(F.regexp_extract(url, _URL_PARTS_PATTERN, 3), "&")
    params = F.sort_array(
        F.filter(
            raw_params,
            lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
        )
    )
    return F.when(
        host != "",
        F.concat_ws(
            "?", F.concat(host, path), F.nullif(F.array_join(params, "&"), F.lit(""))
        ),
    )


def with_url_verdicts(
    pages: DataFrame,
    blocked_urls: DataFrame,
    rules: Sequence[UrlRule] = (),
    bits_per_key: float = BITS_PER_KEY,
) -> DataFrame:
    """Add ``host``, ``path``, ``canonical_url``, ``listed``, ``rule`` and ``verdict`` for each ``url``.

    The longest matching rule applies, and block rules win ties. If no rule matches, ``rule`` is null and a page is
    blocked if and only if it is ``listed``, meaning a ``url`` in ``blocked_urls`` has the same canonical form. Null
    or hostless URLs are allowed in ``pages`` and ignored in the blocklist. Duplicate pages are preserved, and
    blocklist entries are deduplicated.
    """
    url = F.col("url")
    entries_df = blocked_urls.select(canonical_url(url).alias("canonical_url"))
    blocklist_df = materialize(entries_df.distinct(), "blocklist")
    parts = F.struct(
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        canonical_url(url).alias("canonical_url"),
    )
    flagged_df = with_membership_flag(
        with_struct_fields(pages, parts),
        blocklist_df,
        "canonical_url",
        "listed",
        bits_per_key,
    )

    def make_result(rule_name: str | None, verdict: Column) -> Column:
        return F.struct(
            F.lit(rule_name).cast("string").alias("rule"), verdict.alias("verdict")
        )

    def matches(rule: UrlRule) -> Column:
        return F.concat(F.lit("."), "host").endswith(f".{rule.host}") & F.col(
            "path"
        ).startswith(rule.path)

    sorted_rules = sorted(
        rules,
        key=lambda rule: (
            -len(rule.host + rule.path),
            rule.verdict != BLOCK,
            rule.host,
        ),
    )
    cases = (
        F.when(matches(rule), make_result(rule.host + rule.path, F.lit(rule.verdict)))
        for rule in sorted_rules
    )
    return with_struct_fields(
        flagged_df,
        F.coalesce(
            *cases, make_result(None, F.when(F.col("listed"), BLOCK).otherwise(ALLOW))
        ),
    )
