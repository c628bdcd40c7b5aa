"""Tests for parsing landed lap files. All input lines, including the malformed ones, are synthetic."""

from gridcast.jobs.lap_files import load_lap_files
from gridcast.plans import lap_files
from gridcast.sources.inputs import Inputs
from gridcast.streaming.lap_files import keep_file_laps
from gridcast.warehouse import Warehouse
from tests.compare import assert_same_rows, to_tuples
from tests.odd_tables import as_arrow

LAP_FILE_PATH = "season=2024/round=3/session=FP1/laps-0.jsonl"
VALID_LINES = (
    "{}",
    ' {"Driver": null, "driver": 5, "Notes": [1, {"Team": 2}]}\r',
    '{"Driver": "\\u00c9VA", "TyreLife": 3, "SpeedST": 3.1e2, "FreshTyre": true, "LapTime": "PT1M31.204S"}',
)
MALFORMED_LINES = (
    '{"Driver": "A"',
    '{"Driver": "A"} trailing',
    '{"Driver": "A"}{"Driver": "B"}',
    '{"Driver": "A"},{"Driver": "B"}',
    '{"Driver": "A"},{"Driver": "B"}]',
    '{"Driver": "A"},null]',
    '{"Driver":"A"},null] junk {}',
    "null,null]}",
    '{"Driver": "A"},{"_seal": ""}]',
    '[{"Driver": "A"}]',
    "{'Driver': 'A'}",
    "null",
    "12",
    '{"Driver": 7}',
    '{"Team": {"name": "Red"}}',
    '{"SpeedST": "301"}',
    '{"SpeedST": NaN}',
    '{"FreshTyre": 1}',
    '{"LapTime": 91.2}',
    '{"LapTime": "PT91.2S"}',
    '{"LapTime": "PT1M31.S"}',
    '{"LapTime": "PT1M31S\\n"}',
)


def parse_lap_files(spark, *files):
    rows = [
        {"file_id": index, "series_id": 1, "file_path": path, "file_text": text}
        for index, (path, text) in enumerate(files)
    ]
    return lap_files.parse_lines(spark.createDataFrame(as_arrow("lap_files", rows)))


def test_valid_line_must_be_single_json_object_matching_schema(spark):
    lines_df = parse_lap_files(
        spark, (LAP_FILE_PATH, "\n".join((*VALID_LINES, "", " \t", *MALFORMED_LINES)))
    )
    expected = enumerate(MALFORMED_LINES, start=len(VALID_LINES) + 3)
    assert_same_rows(
        to_tuples(
            lap_files.select_bad_lines(lines_df).select("line_number", "bad_text")
        ),
        expected,
    )
    columns = ("driver", "tyre_life", "speed_st", "fresh_tyre", "lap_time", "compound")
    lap_df = lines_df.filter("line_number = 3").select(*columns)
    assert to_tuples(lap_df) == [("ÉVA", 3.0, 310.0, 1, 91.204, None)]


def test_ignores_files_not_matching_session_path_pattern(spark):
    ignored_paths = [
        f"{LAP_FILE_PATH}.tmp",
        f"{LAP_FILE_PATH}\n",
        f"old/{LAP_FILE_PATH}",
        LAP_FILE_PATH.replace("2024", "2" * 10),
        LAP_FILE_PATH.replace("laps-0", ""),
    ]
    status_df = lap_files.classify_files(
        parse_lap_files(
            spark, (LAP_FILE_PATH, ""), *((path, None) for path in ignored_paths)
        )
    )
    expected = [
        (LAP_FILE_PATH, "empty"),
        *((path, "ignored") for path in ignored_paths),
    ]
    assert_same_rows(to_tuples(status_df.select("file_path", "status")), expected)


def test_batch_and_stream_load_files_from_landing_directories(
    spark, tmp_path, warehouse
):
    corrupt_path = LAP_FILE_PATH.replace("FP1", "Q")
    for path, text in (
        (LAP_FILE_PATH, VALID_LINES[2]),
        (corrupt_path, MALFORMED_LINES[0]),
        (corrupt_path.replace("-0", "-1"), VALID_LINES[2]),
    ):
        file = tmp_path / "lap_files" / "series=7" / path
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(text)
    inputs = Inputs(spark, str(tmp_path))
    stream_warehouse = Warehouse.temporary(spark)
    load_lap_files(inputs.table("lap_files"), warehouse)
    keep_file_laps(inputs, stream_warehouse).awaitTermination()

    for target in (warehouse, stream_warehouse):
        laps_df, lines_df, files_df = (
            target.table(name).read()
            for name in ("file_laps", "quarantined_lines", "quarantined_files")
        )
        assert to_tuples(laps_df.select("series_id", "session_type", "driver")) == [
            (7, "FP1", "ÉVA")
        ]
        assert to_tuples(lines_df.select("file_path", "bad_text")) == [
            (corrupt_path, MALFORMED_LINES[0])
        ]
        assert_same_rows(
            to_tuples(files_df.select("status")), [("corrupt",), ("withheld",)]
        )
