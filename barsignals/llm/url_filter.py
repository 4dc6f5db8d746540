"""Allow or block pages using a small rule set and a URL blocklist of any size.

A blocked Bloom filter of the blocklist rules out most pages without a shuffle. Only possible hits
are shuffled, into an exact hash join with the blocklist that removes the false positives.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from barsignals.functions.sql import aggregate
from barsignals.llm.bloom import BlockedBloomFilter
from barsignals.llm.rows import PassthroughColumns
from barsignals.llm.text import literal
from barsignals.llm.urls import canonicalize_url, extract_host, extract_path
from barsignals.operators.joins import join_lookup
from barsignals.session import checkpoint_with_metrics

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class UrlRule:
    """Allows or blocks URLs on ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW!r} or {BLOCK!r}")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: str, path: str) -> str:
        in_domain = f"endswith(concat('.', {host}), {literal('.' + self.host.lower())})"
        return f"{in_domain} AND startswith({path}, {literal(self.path)})"


def classify_urls(
    pages: DataFrame,
    blocked_urls: DataFrame,
    rules: Sequence[UrlRule] = (),
    bits_per_key: float = 12,
) -> DataFrame:
    """Add ``host``, ``path``, ``canonical_url``, ``rule``, ``listed`` and ``verdict`` to each row.

    Both inputs need a ``url`` column. The longest matching rule applies, and block rules win ties.
    If no rule matches, a page is blocked when its canonical URL is in the canonicalized blocklist.
    Null and hostless URLs match neither the blocklist nor any rule, so they are allowed. Duplicate
    blocklist entries have no effect, duplicate pages are retained, and either input may be empty.
    Columns of ``pages`` are preserved unless they share a name with one of the six added columns.
    """
    join_key = "canonical_url"
    blocklist, metrics = checkpoint_with_metrics(
        blocked_urls.selectExpr(f"{canonicalize_url('url')} AS {join_key}").distinct(),
        keys="count(*)",
    )
    bloom = BlockedBloomFilter.of(blocklist, join_key, metrics["keys"], bits_per_key)

    passthrough = PassthroughColumns(pages)
    parsed = passthrough.board(
        host=extract_host("url"),
        path=extract_path("url"),
        canonical_url=canonicalize_url("url"),
    )
    probed = bloom.probe(parsed, join_key)
    candidates = probed.filter("possible_hit")
    candidate_counts = aggregate(candidates, [join_key], hits="count(*)")
    confirmed = candidate_counts.hint("shuffle_hash").join(blocklist, join_key)
    checked = join_lookup(candidates, confirmed, [join_key], "left", load="hits")
    all_pages = checked.unionByName(
        probed.filter("NOT possible_hit"), allowMissingColumns=True
    )

    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict == ALLOW, rule.name)
    )
    blocklist_verdict = f"IF(hits IS NULL, '{ALLOW}', '{BLOCK}')"
    return passthrough.alight(
        all_pages,
        host="host",
        path="path",
        canonical_url=join_key,
        rule=_first_matching_rule(
            {rule: rule.name for rule in sorted_rules}, "string(NULL)"
        ),
        listed="hits IS NOT NULL",
        verdict=_first_matching_rule(
            {rule: rule.verdict for rule in sorted_rules}, blocklist_verdict
        ),
    )


def _first_matching_rule(values: dict[UrlRule, str], default: str) -> str:
    cases = [
        f"WHEN {rule.fits('host', 'path')} THEN {literal(v)}"
        for rule, v in values.items()
    ]
    return f"CASE {' '.join(cases)} ELSE {default} END" if cases else default
