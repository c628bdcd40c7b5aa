"""Strictly parse landed JSON Lines lap files, assign each file a status and select the laps of valid sessions."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast import settings
from gridcast.functions.parsing import duration_to_seconds, is_duration
from gridcast.operators.joins import null_safe_join, anti_join

FILE_SESSION_KEY = ("series_id", "season", "round_number", "session_type")
DAMAGED_STATUSES = ("unreadable", "corrupt")

_FILE_COLUMNS = ("file_id", "file_path", *FILE_SESSION_KEY)
_PATH_PATTERN = (
    r"\Aseason=([0-9]{1,9})/round=([0-9]{1,9})/session=([^/]+)/[^/]+\.jsonl\z"
)

# The fields of a lap record: (JSON field name, column name, field type).
_FIELDS = (
    ("Driver", "driver", "text"),
    ("Team", "team_name", "text"),
    ("LapTime", "lap_time", "duration"),
    ("Sector1Time", "sector1_time", "duration"),
    ("Sector2Time", "sector2_time", "duration"),
    ("Sector3Time", "sector3_time", "duration"),
    ("Compound", "compound", "text"),
    ("TyreLife", "tyre_life", "number"),
    ("FreshTyre", "fresh_tyre", "flag"),
    ("SpeedST", "speed_st", "number"),
)
_SENTINEL_FIELD = "_seal"
# Fields are declared as variants, which keep their JSON type. As strings they would accept numbers too.
_LINE_SCHEMA = f"struct<{', '.join(f'{field}: variant' for field, _, _ in _FIELDS)}, {_SENTINEL_FIELD}: string>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_lines(files: DataFrame) -> DataFrame:
    """Parse files into one row per non-blank line, or one row with a null ``line_number`` if a file has none.

    Valid lines populate the lap columns; malformed lines keep their raw text in ``bad_text``. Files whose path
    does not match the session path pattern have null session columns and are not parsed.
    """
    path = F.col("file_path")
    is_session_path = path.rlike(_PATH_PATTERN)
    # Repartition before parsing: lap text compresses so well that one input split is too much work for one task.
    files_with_keys = files.repartition(
        settings.compute_task_count(files.sparkSession), "file_id"
    ).withColumns(
        {
            "season": F.when(
                is_session_path,
                F.regexp_extract(path, _PATH_PATTERN, 1).try_cast("int"),
            ),
            "round_number": F.when(
                is_session_path,
                F.regexp_extract(path, _PATH_PATTERN, 2).try_cast("int"),
            ),
            "session_type": F.when(
                is_session_path, F.regexp_extract(path, _PATH_PATTERN, 3)
            ),
            "unreadable": F.isnull("file_text"),
        }
    )
    lines = files_with_keys.select(
        *_FILE_COLUMNS,
        "unreadable",
        F.inline_outer(F.when(is_session_path, _split_numbered_lines("file_text"))),
    )
    parsed = lines.withColumn("values", _parse_json_with_sentinel("text")).withColumn(
        "lap", F.get("values", 0)
    )
    fields = {
        column: _read_field(F.col("lap")[field], field_type)
        for field, column, field_type in _FIELDS
    }
    is_single_object = F.isnotnull("lap") & (
        F.get("values", 1)[_SENTINEL_FIELD] == F.sha2("text", 256)
    )
    is_valid_line = F.coalesce(
        reduce(and_, (is_valid for is_valid, _ in fields.values()), is_single_object),
        F.lit(False),
    )
    return parsed.select(
        *_FILE_COLUMNS,
        "unreadable",
        "line_number",
        F.when(~is_valid_line, F.col("text")).alias("bad_text"),
        *(value.alias(column) for column, (_, value) in fields.items()),
    )


def classify_files(lines: DataFrame) -> DataFrame:
    """Return one row per file with its line counts and ``status``, regardless of the other files in its session."""
    is_malformed = F.isnotnull("bad_text")
    line_counts = lines.groupBy(*_FILE_COLUMNS, "unreadable").agg(
        F.count_if(_is_valid_lap()).alias("good_lines"),
        F.count_if(is_malformed).alias("bad_lines"),
        F.min(F.when(is_malformed, F.col("line_number"))).alias("first_bad_line"),
    )
    status = (
        F.when(F.isnull("session_type"), "ignored")
        .when(F.col("unreadable"), "unreadable")
        .when(F.col("bad_lines") > 0, "corrupt")
        .when(F.col("good_lines") == 0, "empty")
        .otherwise("loaded")
    )
    return line_counts.withColumn("status", status).drop("unreadable")


def find_damaged_sessions(file_statuses: DataFrame) -> DataFrame:
    return (
        file_statuses.filter(F.col("status").isin(*DAMAGED_STATUSES))
        .select(*FILE_SESSION_KEY)
        .distinct()
    )


def mark_withheld_files(file_statuses: DataFrame) -> DataFrame:
    """Mark the valid files of damaged sessions as ``withheld``, since a partial load would distort session ranks."""
    flagged = null_safe_join(
        file_statuses,
        find_damaged_sessions(file_statuses).withColumn("session_damaged", F.lit(True)),
        FILE_SESSION_KEY,
    )
    status = F.col("status")
    updated_status = F.when(
        F.col("session_damaged") & ~status.isin(*DAMAGED_STATUSES), "withheld"
    ).otherwise(status)
    return flagged.withColumn("status", updated_status).drop("session_damaged")


def get_quarantined_files(file_statuses: DataFrame) -> DataFrame:
    """Return the files of damaged sessions, each with status ``unreadable``, ``corrupt`` or ``withheld``."""
    return mark_withheld_files(file_statuses).filter(
        F.col("status").isin(*DAMAGED_STATUSES, "withheld")
    )


def select_valid_laps(lines: DataFrame, file_statuses: DataFrame) -> DataFrame:
    """Return the valid laps of sessions that have no unreadable or corrupt file."""
    laps = lines.filter(_is_valid_lap()).select(
        "file_id",
        "line_number",
        *FILE_SESSION_KEY,
        *(column for _, column, _ in _FIELDS),
    )
    return anti_join(laps, find_damaged_sessions(file_statuses), FILE_SESSION_KEY)


def select_bad_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(F.isnotnull("bad_text")).select(
        *_FILE_COLUMNS, "line_number", "bad_text"
    )


def summarize_sessions(file_statuses: DataFrame, laps: DataFrame) -> DataFrame:
    """Return the status (``loaded``, ``empty`` or ``skipped``), counts and best lap of each session that has a file."""
    file_counts = (
        file_statuses.filter(F.isnotnull("session_type"))
        .groupBy(*FILE_SESSION_KEY)
        .agg(
            F.count("*").alias("file_count"),
            F.count_if(F.col("status").isin(*DAMAGED_STATUSES)).alias("bad_files"),
        )
    )
    lap_stats = laps.groupBy(*FILE_SESSION_KEY).agg(
        F.count("*").alias("laps"), F.min("lap_time").alias("best_lap")
    )
    status = (
        F.when(F.col("bad_files") > 0, "skipped")
        .when(F.isnull("laps"), "empty")
        .otherwise("loaded")
    )
    return null_safe_join(file_counts, lap_stats, FILE_SESSION_KEY).select(
        *FILE_SESSION_KEY,
        status.alias("status"),
        "file_count",
        "bad_files",
        F.zeroifnull("laps").alias("laps"),
        "best_lap",
    )


def _is_valid_lap() -> Column:
    return F.isnotnull("line_number") & F.isnull("bad_text")


def _split_numbered_lines(text_column: str) -> Column:
    lines = F.transform(
        F.split(text_column, "\n"),
        lambda line, index: F.struct(
            (index + 1).alias("line_number"), line.alias("text")
        ),
    )
    return F.filter(lines, lambda line: line["text"].rlike(r"(?U)\S"))


def _parse_json_with_sentinel(text_column: str) -> Column:
    """Parse the line as the first element of a JSON array, followed by a sentinel object holding the line's hash.

    Spark's parser normally stops after the first value and ignores trailing content. Inside an array, trailing
    content either causes a syntax error or displaces the sentinel. A line cannot forge the sentinel, because it
    cannot contain its own hash.
    """
    json_array = F.concat(
        F.lit("["),
        text_column,
        F.lit(f',{{"{_SENTINEL_FIELD}":"'),
        F.sha2(text_column, 256),
        F.lit('"}]'),
    )
    return F.from_json(json_array, f"array<{_LINE_SCHEMA}>", _STRICT_JSON_OPTIONS)


def _read_field(field: Column, field_type: str) -> tuple[Column, Column]:
    """Return ``(is_valid, value)`` for a field. It is valid if it is missing, null or of the expected type."""
    json_type = F.schema_of_variant(field)
    text = F.try_variant_get(field, "$", "string")
    if field_type == "text":
        matches_type, value = json_type == "STRING", text
    elif field_type == "duration":
        matches_type = (json_type == "STRING") & is_duration(text)
        value = duration_to_seconds(text)
    elif field_type == "number":
        matches_type = json_type.rlike(r"\A(BIGINT|DECIMAL|DOUBLE)")
        value = F.try_variant_get(field, "$", "double")
    else:
        matches_type = json_type == "BOOLEAN"
        value = F.try_variant_get(field, "$", "boolean").cast("int")
    return field.isNull() | F.is_variant_null(field) | matches_type, value
