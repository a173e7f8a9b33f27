import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stayrisk.llm.bloom_cascade import build_cascade
from stayrisk.llm.queries import URL_RULES
from stayrisk.llm.url_filter import RULE_SCHEMA, apply_url_rules
from tests.llm.support import CLASHING_COLUMNS, to_sorted_tuples

PAGES_SCHEMA = "page_id long, url string"


def test_cascade_is_exact_over_universe_despite_first_level_false_positives(frame):
    universe = [f"key {i}" for i in range(20_000)]
    member_keys = [*universe[::40], "outside the universe"]
    key_dfs = [
        frame("key string", [(key,) for key in [*keys, None, keys[0]]])
        for keys in (member_keys, universe)
    ]
    cascade = build_cascade(*key_dfs, first_error_rate=0.25)
    assert len(cascade.levels) >= 3 and cascade.levels[0].passes(
        universe
    ).sum() > 2 * len(member_keys)
    assert cascade.contains(pa.array(universe)).tolist() == [
        i % 40 == 0 for i in range(20_000)
    ]
    with pytest.raises(ValueError, match="max_bytes"):
        build_cascade(*key_dfs, max_bytes=64)


def test_classifies_edge_case_urls_without_join_or_shuffle(frame):
    long_host = "a." * 50_000 + "net"
    long_path = "/fr/" + "x/" * 50_000
    expected = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "http://example.com": ("example.com", "", None, "allow"),
        "http://example.com?x=/en/": ("example.com", "", None, "allow"),
        "http://example.com/en": ("example.com", "/en", "com/", "allow"),
        "http://EXAMPLE.com/en/#top": (
            "example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://a.www.example.com/en/1": (
            "a.www.example.com",
            "/en/1",
            "www.example.com/en/",
            "allow",
        ),
        "http://awww.example.com/en/1": (
            "awww.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "http://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
        "://É x.net/es/a\nb?u=http://a.com/": (
            "É x.net",
            "/es/a\nb",
            "net/es/",
            "block",
        ),
        "file:///net/es/": ("", "/net/es/", None, "allow"),
        f"http://{long_host}{long_path}": (long_host, long_path, "net/fr/", "block"),
    }
    rows = [
        *enumerate(expected),
        (None, "http://example.com/en"),
        (None, "http://example.com/en"),
    ]
    pages_df = frame(PAGES_SCHEMA, rows).withColumns(
        dict.fromkeys(CLASHING_COLUMNS, F.lit(0))
    )
    result_df = apply_url_rules(pages_df, frame(RULE_SCHEMA, URL_RULES))
    assert to_sorted_tuples(result_df.collect()) == to_sorted_tuples(
        (page_id, *expected[url]) for page_id, url in rows
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan


def test_rule_precedence_and_tie_breaking_match_brute_force_search(frame):
    rng = random.Random(0)

    def generate_host_and_path() -> tuple[str, str]:
        return ".".join(rng.choices("abc", k=rng.randint(1, 4))), "/" + "".join(
            rng.choices("xy/", k=rng.randint(0, 4))
        )

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(300)
    ]
    pages = [generate_host_and_path() for _ in range(1500)]
    expected = []
    for page_id, (host, path) in enumerate(pages):
        matching_rules = [
            (len(domain + prefix), len(domain), verdict, domain + prefix)
            for domain, prefix, verdict in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        *_, verdict, rule = max(matching_rules, default=("block", None))
        expected.append((page_id, host, path, rule, verdict))
    pages_df = frame(
        PAGES_SCHEMA,
        [
            (page_id, f"https://{host}{path}")
            for page_id, (host, path) in enumerate(pages)
        ],
    )
    invalid_rules = [(None, "/", "allow"), ("a", "/", None), ("a", "/", "maybe")]
    result_df = apply_url_rules(
        pages_df,
        frame(RULE_SCHEMA, rules + invalid_rules),
        default="block",
        first_error_rate=0.3,
    )
    assert to_sorted_tuples(result_df.collect()) == to_sorted_tuples(expected)


def test_handles_empty_pages_or_rules(frame):
    assert (
        apply_url_rules(
            frame(PAGES_SCHEMA, []), frame(RULE_SCHEMA, URL_RULES)
        ).collect()
        == []
    )
    result_df = apply_url_rules(
        frame(PAGES_SCHEMA, [(1, "http://a.com/")]), frame(RULE_SCHEMA, [])
    )
    assert to_sorted_tuples(result_df.collect()) == [(1, "a.com", "/", None, "allow")]
