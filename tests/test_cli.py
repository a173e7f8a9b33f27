import pytest

from stayrisk import cli
from stayrisk.sources.versions import get_latest_version
from tests.support import append_parquet_file, make_arrow_table


def test_options_match_job_signature():
    args = cli.build_parser().parse_args(
        ["train-full-run", "data", "--fast", "--tree-scale", "1", "--output", "o"]
    )
    assert (args.fast, args.tree_scale, args.draws, args.output) == (True, 1.0, 20, "o")


@pytest.mark.parametrize("words", [[], ["build-cohort"]])
def test_help_is_printed(words, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([*words, "--help"])
    assert "first eligible stay" in " ".join(capsys.readouterr().out.split())


def test_job_writes_outputs_and_result(spark, small_dir, tmp_path):
    exit_code = cli.main(
        [
            "score-discharges",
            small_dir,
            "--output",
            f"{tmp_path}/o",
            "--save-result",
            f"{tmp_path}/r",
        ]
    )
    worklist_df = get_latest_version(spark, f"{tmp_path}/o").read_table("worklist")
    assert (
        exit_code == 0
        and spark.read.parquet(f"{tmp_path}/r").count() == worklist_df.count() > 0
    )


def test_exit_code_reports_failed_checks(spark, small_dir):
    assert cli.main(["validate-saved-run", small_dir]) == 1
    assert cli.main(["label-correlation-guard", small_dir]) == 0


def test_validation_rejects_model_with_label_leakage(spark, tmp_path):
    append_parquet_file(
        tmp_path,
        "model_terms",
        make_arrow_table(
            "model_terms", [{"term": "hindsight", "feature": "readmitted"}]
        ),
    )
    with pytest.raises(ValueError, match="must not read readmitted"):
        cli.main(["validate-saved-run", str(tmp_path)])
