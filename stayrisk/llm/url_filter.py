"""Allow or block pages by host and path rules, looked up in a Bloom filter cascade instead of a join."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayrisk.llm.arrays import Batches, run_sums
from stayrisk.llm.bloom_cascade import build_cascade
from stayrisk.llm.corpus import ascii_lower
from stayrisk.runtime import collect_bounded

RULE_SCHEMA = "host string, path string, verdict string"
VERDICTS = ("allow", "block")

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_MAX_RULE_SHAPES = 10_000


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    first_error_rate: float | None = None,
) -> DataFrame:
    """Return ``page_id, host, path, rule, verdict`` for every row of ``pages``.

    A rule (``host, path, verdict``) matches its host and all subdomains when its path is a prefix of the page's path.
    The longest matching rule wins; ties go to the longer host, then to ``block``. If no rule matches, ``rule`` is
    null and the verdict is ``default``. The pages are scanned, never shuffled.

    A null URL, or one without ``://``, has an empty host and path. Duplicate pages and null ids are evaluated like
    any other, other columns are ignored, and empty input produces no rows. A rule with a null path matches every
    path; a rule without a host or a known verdict is ignored.
    """
    rules = rules.where(
        F.col("verdict").isin(*VERDICTS) & (F.col("host") != "")
    ).select(
        ascii_lower(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
    )
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    parsed_pages = pages.select(
        "page_id",
        ascii_lower(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    ).withColumn("keys", _candidate_rule_keys(rules))
    cascade = build_cascade(
        rules.select(F.concat("verdict", F.lit(" "), "host", "path").alias("key")),
        parsed_pages.select(F.explode("keys").alias("key")),
        first_error_rate,
    )

    def filter_matching_keys(batches: Batches) -> Batches:
        for batch in batches:
            keys = batch["keys"].flatten()
            is_match = cascade.contains(keys)
            end_offsets = np.cumsum(
                run_sums(is_match, batch["keys"].value_lengths().to_numpy())
            )
            matching_keys = pa.ListArray.from_arrays(
                np.append(0, end_offsets), keys.filter(is_match)
            )
            yield batch.drop_columns("keys").append_column("keys", matching_keys)

    best_match = F.array_max(F.transform("keys", _rule_precedence))
    evaluated_pages = parsed_pages.mapInArrow(
        filter_matching_keys, parsed_pages.schema
    ).withColumn("winner", best_match)
    verdict = F.coalesce("winner.verdict", F.lit(default)).alias("verdict")
    return evaluated_pages.select("page_id", "host", "path", "winner.rule", verdict)


def _candidate_rule_keys(rules: DataFrame) -> Column:
    """Build a page's candidate ``<verdict> <host><path>`` keys for the host depths and path lengths in ``rules``."""
    rule_shapes = rules.select(
        F.size(F.split("host", r"\.")), F.length("path")
    ).distinct()
    key_exprs = [
        f"concat('{verdict} ', substring_index(host, '.', -{host_depth}), left(path, {path_length}))"
        for host_depth, path_length in sorted(
            collect_bounded(rule_shapes, _MAX_RULE_SHAPES, "shapes of rules")
        )
        for verdict in VERDICTS
    ]
    return F.expr(f"array_distinct(array({', '.join(key_exprs)}))").cast(
        "array<string>"
    )


def _rule_precedence(key: Column) -> Column:
    verdict_and_rule = F.split(key, " ", 2)
    rule = verdict_and_rule[1]
    return F.struct(
        F.length(rule).alias("length"),
        F.length(F.substring_index(rule, "/", 1)).alias("host_length"),
        verdict_and_rule[0].alias("verdict"),
        rule.alias("rule"),
    )
