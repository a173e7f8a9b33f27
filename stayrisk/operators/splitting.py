"""Random splits, folds and samples of exact size that do not depend on partitioning or row order.

Each row gets a collision-free hash of its bigint key (``lot``). Sampling k rows means finding the k-th smallest hash,
which takes a few small aggregations. After that, membership is a row-wise predicate, so the data is never sorted
or shuffled.
"""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from itertools import accumulate
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayrisk.columns import LABEL, PATIENT_ID, ENCOUNTER_ID
from stayrisk.functions.randomness import random_bits, uniform
from stayrisk.functions.sql import (
    case_when,
    with_expressions,
    literal,
    is_in,
    aggregate_by,
)
from stayrisk.policy import SEED
from stayrisk.runtime import checkpoint

HOLDOUT_SHARE = Fraction(1, 5)
FOLDS = 5

_BITS_PER_PASS = 10


@dataclass(frozen=True)
class _RankSearch:
    """Search state for the ``rank``-th smallest of the ``size`` hashes in a stratum that start with ``prefix``."""

    stratum: int
    rank: int
    prefix: int = 0
    size: int = 0

    def narrow(self, histogram: Sequence[tuple[int, int, int]]) -> Self:
        """Narrow to the bucket containing the target rank, given sorted (stratum, prefix, count) sub-buckets."""
        rank = self.rank
        for _, prefix, count in histogram:
            if rank <= count:
                return replace(self, rank=rank, prefix=prefix, size=count)
            rank -= count
        raise ValueError(f"stratum {self.stratum} has too few rows for the draw")


class StratifiedSplitter:
    """Assigns rows with unique keys to named splits of exact size, separately within each integer stratum."""

    def __init__(
        self, df: DataFrame, key: str, salt: str, seed: int = SEED, stratum: str = "0"
    ):
        self.lot = random_bits(seed, salt, key)
        self._stratum = stratum
        self._lots = df.selectExpr(f"{stratum} AS stratum", f"{self.lot} AS lot")
        self._coarse = self._histogram(64 - _BITS_PER_PASS, "true")
        self.sizes: Counter[int] = Counter()
        for stratum_value, _, count in self._coarse:
            self.sizes[stratum_value] += count

    def deal(self, split_sizes: Mapping[int, Mapping]) -> str:
        """Build an expression for each row's split, given the split sizes per stratum; null for unassigned rows."""
        boundaries = [
            (stratum, split, end_rank)
            for stratum, sizes in split_sizes.items()
            for split, end_rank in zip(sizes, accumulate(sizes.values()), strict=True)
            if sizes[split]
        ]
        cutoffs = self._lots_at(
            [_RankSearch(stratum, end_rank) for stratum, _, end_rank in boundaries]
        )
        return case_when(
            (f"{self._stratum} = {stratum} AND {self.lot} <= {cutoff}L", literal(split))
            for (stratum, split, _), cutoff in zip(boundaries, cutoffs, strict=True)
        )

    def _histogram(self, shift: int, condition: str) -> list[tuple[int, int, int]]:
        prefixes = self._lots.where(condition).selectExpr(
            "stratum", f"shiftright(lot, {shift}) AS prefix"
        )
        return sorted(
            map(tuple, prefixes.groupBy("stratum", "prefix").count().collect())
        )

    def _lots_at(self, searches: list[_RankSearch]) -> list[int]:
        """Find the hash at each target rank by radix selection.

        Each pass resolves more leading bits and collects at most 1,024 counts per search.
        """
        shift = 64 - _BITS_PER_PASS
        searches = [
            s.narrow([row for row in self._coarse if row[0] == s.stratum])
            for s in searches
        ]
        while searches and shift:
            step = (
                shift
                if max(s.size for s in searches) <= 2**_BITS_PER_PASS
                else min(shift, _BITS_PER_PASS)
            )
            condition = " OR ".join(
                f"stratum = {s.stratum} AND shiftright(lot, {shift}) = {s.prefix}"
                for s in searches
            )
            shift -= step
            histogram = self._histogram(shift, condition)
            searches = [
                s.narrow(
                    [
                        row
                        for row in histogram
                        if (row[0], row[1] >> step) == (s.stratum, s.prefix)
                    ]
                )
                for s in searches
            ]
        return [s.prefix for s in searches]


def stratified_sizes(
    label_counts: Mapping[int, int], split_shares: Mapping[str, Fraction]
) -> dict[int, dict[str, int]]:
    """Compute row counts per label and split.

    Each split takes its share of the remaining rows, rounded up; 'train' gets the rest.
    """
    remaining = {label: label_counts.get(label, 0) for label in (0, 1)}
    sizes: dict[int, dict[str, int]] = {0: {}, 1: {}}
    for split, share in {**split_shares, "train": Fraction(1)}.items():
        n_remaining = remaining[0] + remaining[1]
        split_size = math.ceil(n_remaining * share)
        positives = math.floor(
            Fraction(split_size * remaining[1], n_remaining or 1) + Fraction(1, 2)
        )
        for label, count in ((0, split_size - positives), (1, positives)):
            sizes[label][split] = count
            remaining[label] -= count
    return sizes


def stratified_split(
    df: DataFrame,
    test_share: Fraction = HOLDOUT_SHARE,
    val_share: Fraction = HOLDOUT_SHARE,
    key: str = ENCOUNTER_ID,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split``: 'test', 'val' or 'train', each with the same positive rate. Scans ``df`` multiple times."""
    splitter = StratifiedSplitter(df, key, "split", seed, LABEL)
    sizes = stratified_sizes(
        splitter.sizes, {"test": test_share, "val": val_share / (1 - test_share)}
    )
    return with_expressions(df, {"split": f"string({splitter.deal(sizes)})"})


def group_split(
    df: DataFrame,
    group_col: str = PATIENT_ID,
    test_share: Fraction = HOLDOUT_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split``: 'test' for all rows in ``test_share`` of the groups, regardless of group size, else 'train'."""
    splitter = StratifiedSplitter(
        checkpoint(df.select(group_col).distinct()), group_col, "group split", seed
    )
    split_expr = splitter.deal({0: {"test": math.ceil(splitter.sizes[0] * test_share)}})
    return with_expressions(df, {"split": f"coalesce({split_expr}, 'train')"})


def stratified_folds(
    df: DataFrame, n_folds: int = FOLDS, key: str = ENCOUNTER_ID, seed: int = SEED
) -> DataFrame:
    """Add a zero-based ``fold``. Fold sizes differ by at most one, overall and per label. Scans ``df`` multiple times."""
    splitter = StratifiedSplitter(df, key, "fold", seed, LABEL)
    sizes, n_assigned = {}, 0
    for label, count in sorted(splitter.sizes.items()):
        sizes[label] = {
            fold: len(range((fold - n_assigned) % n_folds, count, n_folds))
            for fold in range(n_folds)
        }
        n_assigned += count
    return with_expressions(df, {"fold": f"int({splitter.deal(sizes)})"})


def with_recorded_split(df: DataFrame, holdout: DataFrame) -> DataFrame:
    """Add ``split`` and ``is_held_out`` from a (patient_nbr, split) table; unmatched patients default to 'train'."""
    joined = df.join(holdout, PATIENT_ID, "left")
    return with_expressions(
        joined,
        {"is_held_out": "split IS NOT NULL", "split": "coalesce(split, 'train')"},
    )


def sample_with_pins(
    df: DataFrame,
    pinned_keys: Sequence[int],
    size: int,
    key: str = ENCOUNTER_ID,
    seed: int = SEED,
) -> DataFrame:
    """Return ``size`` rows numbered by ``sample_no``: the pinned keys first, then a uniform sample of the rest."""
    is_pinned = is_in(key, pinned_keys)
    splitter = StratifiedSplitter(df, key, "sample", seed, f"int({is_pinned})")
    n_unpinned = min(max(size - splitter.sizes[1], 0), splitter.sizes[0])
    sampled = with_expressions(df, {"pinned": is_pinned}).where(
        f"pinned OR {splitter.deal({0: {True: n_unpinned}})}"
    )
    window = Window.orderBy(
        F.desc("pinned"), F.expr(f"IF(pinned, {key}, {splitter.lot})")
    )
    return sampled.select(F.row_number().over(window).alias("sample_no"), "*")


def fetch_sample(
    df: DataFrame,
    size: float,
    total_rows: int,
    salt: str,
    key: str = ENCOUNTER_ID,
    seed: int = SEED,
) -> pa.Table:
    """Collect a uniform sample of about ``size`` out of ``total_rows`` rows to the driver, sorted by ``key``."""
    return (
        df.where(f"{uniform(seed, salt, key)} * {total_rows} < {size}")
        .toArrow()
        .sort_by(key)
    )


def mask_at_random(
    df: DataFrame,
    columns: Sequence[str],
    percents: Sequence[int],
    key: str = ENCOUNTER_ID,
    seed: int = SEED,
) -> DataFrame:
    """Replicate ``df`` once per ``missing_pct``, nulling each value in ``columns`` with that probability."""
    replicated = df.selectExpr(
        "*", f"explode(array({', '.join(map(str, percents))})) AS missing_pct"
    )
    return with_expressions(
        replicated,
        {
            name: f"IF({uniform(seed, f'blank {name}', 'missing_pct', key)} < missing_pct / 100, NULL, double({name}))"
            for name in columns
        },
    )


def split_summary(df: DataFrame) -> DataFrame:
    """Return the row count, share and positive rate of each split."""
    return aggregate_by(
        df, ["split"], {"n_rows": "count(*)", "positives": f"sum({LABEL})"}
    ).selectExpr(
        "split",
        "n_rows",
        "bround(n_rows / sum(n_rows) OVER (), 4) AS share",
        "positives",
        "bround(positives / n_rows, 4) AS positive_rate",
    )
