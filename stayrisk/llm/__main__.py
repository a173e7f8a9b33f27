"""Command-line entry point: ``python -m stayrisk.llm <job> <data_dir> [options]``."""

import sys
from collections.abc import Sequence

from stayrisk import cli
from stayrisk.llm import queries
from stayrisk.llm.training_shards import verify_shards

_JOBS = (
    queries.url_verdicts,
    queries.secret_findings,
    queries.quality_verdicts,
    queries.quality_scores,
    queries.language_model_scores,
    queries.exact_copies,
    queries.near_copies,
    queries.source_mix,
    queries.packed_sequences,
    queries.training_order,
    verify_shards,
)


def main(argv: Sequence[str] | None = None) -> int:
    return cli.main(argv, {job.__name__.replace("_", "-"): job for job in _JOBS})


if __name__ == "__main__":
    sys.exit(main())
