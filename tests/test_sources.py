"""Tests for raw data ingestion. All files, archives and messages are synthetic, and many are deliberately corrupted."""

import hashlib
import io
import zipfile

import pytest

from stayrisk.columns import FEATURES, ENCOUNTER_COLUMNS
from stayrisk.plans.ingestion import (
    import_extract,
    ingest_archives,
    load_archived_stays,
    load_encounter_files,
)
from stayrisk.plans.inputs import Inputs
from stayrisk.sources.code_lists import parse_code_lists, read_code_file
from stayrisk.sources.csv_files import (
    filter_accepted_lines,
    parse_csv_files,
    filter_rejected_lines,
)
from stayrisk.sources.messages import parse_messages, filter_readable_records
from stayrisk.sources.versions import get_latest_version
from tests.support import (
    append_parquet_file,
    collect_sorted_rows,
    make_stay,
    make_arrow_table,
)


def make_csv_text(*stays: dict) -> str:
    return "\n".join(
        [
            ",".join(ENCOUNTER_COLUMNS),
            *(",".join(str(row[name]) for name in ENCOUNTER_COLUMNS) for row in stays),
        ]
    )


def make_zip(members: dict[str, str | bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


THREE_STAYS_CSV = (
    make_csv_text(
        make_stay(1, 7, readmitted="<30"),
        make_stay(2, 7, race='"two\nlines"'),
        make_stay(3, 8),
    )
    + "\n\n"
)


def test_parse_code_lists_handles_sections_duplicates_and_invalid_lines(
    spark, tmp_path
):
    lines = [
        "1,before any header",
        "a_id,description",
        "1,forgotten",
        "9,forgotten too",
        ",",
        "2,between sections",
        ' b_id , "Description"\r',
        '1,"x, y"\r',
        "02,first",
        "2,last",
        "3",
        "4,?",
        "5,NULL",
        "6.5,no code",
        "3000000000,too large",
        "a_id,DESCRIPTION",
        "-1,fresh",
        "\t",
        "7,after the end",
    ]
    (tmp_path / "codes.csv").write_text("\n".join(lines), newline="")
    assert collect_sorted_rows(
        parse_code_lists(read_code_file(spark, str(tmp_path / "codes.csv")))
    ) == [
        ("a_id", -1, "fresh"),
        ("b_id", 1, "x, y"),
        ("b_id", 2, "last"),
        ("b_id", 3, "Unknown"),
        ("b_id", 4, "Unknown"),
        ("b_id", 5, "NULL"),
    ]


def test_csv_parser_preserves_text_and_rejects_malformed_input(frame):
    long_note = "a, b " * 20_000
    files_df = frame(
        "file_id bigint, csv_text string",
        [
            (
                1,
                '\r\na,b\r\n"x, ""y""", é \r\n\r\n,\r\nshort\r\n1,2,3\r\n"open,2\r\na,b',
            ),
            (2, f'"a",b\n5" scar,"{long_note}"\n'),
            (3, "a,b,c\n1,2,3"),
            (4, None),
            (5, "a,b"),
        ],
    )
    parsed_df = parse_csv_files(files_df, ("a", "b"))
    assert set(collect_sorted_rows(filter_accepted_lines(parsed_df))) == {
        (1, 'x, "y"', " é "),
        (1, "", ""),
        (1, "a", "b"),
        (2, '5" scar', long_note),
    }
    assert collect_sorted_rows(filter_rejected_lines(parsed_df).drop("line")) == [
        (1, 6, "wrong_field_count"),
        (1, 7, "wrong_field_count"),
        (1, 8, "unclosed_quote"),
        (3, None, "wrong_header"),
        (4, None, "empty_file"),
    ]


def test_loads_csv_files_from_directory(spark, tmp_path):
    (tmp_path / "in" / "site").mkdir(parents=True)
    (tmp_path / "in" / "site" / "a.csv").write_text(
        make_csv_text(make_stay(1, time_in_hospital=" 07 "), make_stay("?", 5))
    )
    (tmp_path / "in" / "b.csv").write_text("other,header\n1,2")
    loaded_df = load_encounter_files(
        spark, str(tmp_path / "in"), str(tmp_path / "out"), loose_files=True
    )
    assert collect_sorted_rows(
        loaded_df.select("patient_nbr", "encounter_id", "time_in_hospital")
    ) == [(1, 1, 7), (5, None, 1)]
    assert (
        filter_rejected_lines(
            get_latest_version(spark, str(tmp_path / "out")).read_table("stays")
        )
        .first()
        .status
        == "wrong_header"
    )


def test_message_must_be_a_single_valid_json_object(frame):
    valid = [
        '{"race": "a", "race": "b", "Race": "c"}',
        ' {"race": 7, "x": {"race": "no"}} ',
        '{"race": [true]}',
        "{}",
    ]
    invalid = [
        None,
        "",
        "null",
        "[]",
        '"text"',
        '[{"race": "a"}]',
        '{"race": "a"',
        '{"race": "a"} x',
        "{}, {}",
        "{'race': 'a'}",
        '{"race": NaN}',
        '{"race": 01}',
        '{"race": "a",}',
        '{}], "seal": 1}',
    ]
    messages_df = frame(
        "message_id int, record_json string", enumerate(valid + invalid)
    )
    assert collect_sorted_rows(
        filter_readable_records(messages_df).select("message_id", "race")
    ) == [(0, "b"), (1, "7"), (2, "[true]"), (3, None)]
    assert [
        row[1]
        for row in collect_sorted_rows(
            parse_messages(messages_df).where("NOT is_readable")
        )
    ] == invalid


def test_archives_are_checksummed_extracted_and_validated(spark, tmp_path):
    valid_zip = make_zip(
        {
            "old/encounters.csv": "stale",
            "../new/encounters.csv": THREE_STAYS_CSV,
            "codes.csv": "codes",
        }
    )
    deliveries = [
        (1, valid_zip, hashlib.sha256(valid_zip).hexdigest(), 3),
        (
            2,
            make_zip(
                {"encounters.csv": "ignored", "A.ZIP": valid_zip, "b.zip": b"junk"}
            ),
            "stale",
            None,
        ),
        (3, valid_zip, None, 4),
        (4, make_zip({"encounters.csv": "x,y\n1,2\n"}), None, 1),
        (5, make_zip({"old_encounters.csv": THREE_STAYS_CSV}), None, 3),
        (6, valid_zip[:-30], None, 3),
        (7, None, "abc", 3),
    ]
    columns = ("delivery_id", "zip_bytes", "pinned_sha256", "announced_rows")
    append_parquet_file(
        tmp_path,
        "zip_deliveries",
        make_arrow_table(
            "zip_deliveries", [dict(zip(columns, d, strict=True)) for d in deliveries]
        ),
    )
    output_dir = tmp_path / "out put"
    expected = [
        (1, True, "ok", 3, 50, 2, 1),
        (2, False, "ok", 3, 50, 2, 1),
        (3, None, "bad_shape", 3, 50, 2, 1),
        (4, None, "bad_shape", 1, 2, 0, 0),
        (5, None, "no_data", None, None, None, None),
        (6, None, "unreadable", None, None, None, None),
        (7, None, "unreadable", None, None, None, None),
    ]
    assert (
        collect_sorted_rows(ingest_archives(spark, str(tmp_path), str(output_dir)))
        == expected
    )
    assert (output_dir / "raw" / "2" / "encounters.csv").read_text() == THREE_STAYS_CSV

    codes_path = output_dir / "raw" / "1" / "codes.csv"
    codes_path.write_text("edited")
    assert (
        collect_sorted_rows(ingest_archives(spark, str(tmp_path), str(output_dir)))
        == expected
    )
    assert codes_path.read_text() == "edited"
    assert (
        collect_sorted_rows(
            ingest_archives(spark, str(tmp_path), str(output_dir), force=True)
        )
        == expected
    )
    assert codes_path.read_text() == "codes"
    loaded_df = load_archived_stays(spark, str(tmp_path), str(output_dir)).where(
        "encounter_id = 2"
    )
    assert collect_sorted_rows(loaded_df.select("delivery_id", "race")) == [
        (1, "two\nlines"),
        (2, "two\nlines"),
    ]


def test_ingests_archive_files_listed_in_manifest(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.zip").write_bytes(
        make_zip({"encounters.csv": THREE_STAYS_CSV})
    )
    (tmp_path / "manifest.csv").write_text(
        "delivery_id,file_name,pinned_sha256,announced_rows\n1,a.zip,,3\n2,lost.zip,,3\n"
    )
    report_df = ingest_archives(
        spark, str(tmp_path / "in"), manifest=str(tmp_path / "manifest.csv")
    )
    assert collect_sorted_rows(report_df.select("delivery_id", "status")) == [
        (1, "ok"),
        (2, "unreadable"),
    ]


def test_manifest_resolves_duplicate_file_names_by_relative_path(spark, tmp_path):
    for subdir, csv_text in (
        ("jan", THREE_STAYS_CSV),
        ("f%20 b", make_csv_text(make_stay(1))),
    ):
        (tmp_path / "in box" / subdir).mkdir(parents=True)
        (tmp_path / "in box" / subdir / "d.zip").write_bytes(
            make_zip({"encounters.csv": csv_text})
        )
    (tmp_path / "manifest.csv").write_text(
        "delivery_id,file_name,pinned_sha256,announced_rows\n1,jan/d.zip,,3\n2,f%20 b/d.zip,,1\n3,d.zip,,3\n"
    )
    report_df = ingest_archives(
        spark, f"{tmp_path}/in box/", manifest=str(tmp_path / "manifest.csv")
    )
    assert collect_sorted_rows(report_df.select("delivery_id", "status")) == [
        (1, "ok"),
        (2, "ok"),
        (3, "unreadable"),
    ]


def test_archived_columns_are_matched_by_name_and_unknown_headers_are_quarantined(
    spark, tmp_path
):
    row = make_stay(7, 8, race="Asian", gender="Male")
    reversed_csv = "\n".join(
        ",".join(map(str, reversed(line))) for line in (row.keys(), row.values())
    )
    csv_texts = [
        reversed_csv,
        reversed_csv.replace("race", "creed"),
        reversed_csv.replace("race", "gender"),
    ]
    deliveries = [
        {"delivery_id": n, "zip_bytes": make_zip({"encounters.csv": text})}
        for n, text in enumerate(csv_texts)
    ]
    append_parquet_file(
        tmp_path, "zip_deliveries", make_arrow_table("zip_deliveries", deliveries)
    )
    loaded_df = load_archived_stays(spark, str(tmp_path), str(tmp_path / "out"))
    assert [row[:5] for row in loaded_df.collect()] == [(0, 7, 8, "Asian", "Male")]
    (quarantine_dir,) = tmp_path.glob("out/loaded/*/stays/is_known=false")
    assert collect_sorted_rows(
        spark.read.parquet(str(quarantine_dir)).select("delivery_id")
    ) == [(1,), (2,)]


def test_loaded_stay_counts_match_report_for_accepted_archives(spark, medium_dir):
    accepted_df = (
        ingest_archives(spark, medium_dir)
        .where("status = 'ok'")
        .select("delivery_id", "n_rows", "n_early")
    )
    loaded_df = load_archived_stays(spark, medium_dir).selectExpr(
        "delivery_id", "1 AS n", "int(readmitted <=> '<30') AS early"
    )
    assert collect_sorted_rows(
        loaded_df.groupBy("delivery_id").sum("n", "early")
    ) == collect_sorted_rows(accepted_df)


def test_loads_no_stays_when_no_archive_is_accepted(spark, tmp_path):
    append_parquet_file(
        tmp_path,
        "zip_deliveries",
        make_arrow_table("zip_deliveries", [{"delivery_id": 1}]),
    )
    assert load_archived_stays(spark, str(tmp_path)).isEmpty()


def test_imported_extract_round_trips_through_data_directory(spark, tmp_path):
    (tmp_path / "stays.csv").write_text(
        make_csv_text(make_stay(1, race="", a1cresult="None", diag_1='"a, ""b"""'))
    )
    (tmp_path / "codes.csv").write_text("admission_type_id,description\n1,Emergency\n")
    import_extract(
        spark,
        str(tmp_path / "data"),
        str(tmp_path / "stays.csv"),
        str(tmp_path / "codes.csv"),
    )
    patient = Inputs(spark, str(tmp_path / "data")).feature_table().first()
    assert (
        patient.race,
        patient.a1cresult,
        patient.diag_1,
        patient.emergency_admission,
    ) == ("", "None", 'a, "b"', 1)


def test_missing_registry_falls_back_to_default(spark, tmp_path):
    with pytest.warns(UserWarning, match="built-in"):
        registered_features = {
            row.feature for row in Inputs(spark, str(tmp_path)).registry().collect()
        }
    assert len(registered_features) == 24 and registered_features <= set(
        FEATURES.quantitative
    )
