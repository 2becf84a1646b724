"""Column expressions shared by the jobs, each with its DuckDB SQL twin where a report needs one."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repopulse.schema import DAY_NAMES


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pct(n, d, decimals: int = 2) -> Column:
    """``100 * n / d`` rounded half away from zero to ``decimals`` places; NULL when ``d`` is 0.

    Integer arithmetic keeps halves exact: a double ``1.005`` would otherwise round down.
    """
    scale = 10**decimals
    n, d = _col(n).cast("long"), _col(d).cast("long")
    a = F.abs(n) * (200 * scale) + d
    b = d * 2
    quotient = (a - F.pmod(a, b)) / b
    return F.when(d != 0, F.signum(n) * quotient / scale).cast("double")


def sql_pct(n: str, d: str, decimals: int = 2) -> str:
    """DuckDB form of :func:`pct` over SQL expressions ``n`` and ``d``."""
    scale = 10**decimals
    return (
        f"CASE WHEN ({d}) <> 0 THEN CAST(sign({n}) * ((abs({n}) * {200 * scale} + ({d})) "
        f"// (2 * ({d}))) AS DOUBLE) / {scale} END"
    )


def day_start(day: date | str | None = None, minus_days: int = 0) -> Column:
    """Midnight of ``day`` minus ``minus_days`` as a TIMESTAMP_NTZ literal (``day`` defaults to today, UTC)."""
    start = _as_date(day) - timedelta(days=minus_days)
    return F.lit(start.strftime("%Y-%m-%d 00:00:00")).cast("timestamp_ntz")


def sql_day_start(day: date | str | None = None, minus_days: int = 0) -> str:
    start = _as_date(day) - timedelta(days=minus_days)
    return f"TIMESTAMP '{start.strftime('%Y-%m-%d')} 00:00:00'"


def _as_date(day) -> date:
    if day is None:
        return datetime.utcnow().date()
    if isinstance(day, datetime):
        return day.date()
    if isinstance(day, date):
        return day
    return date.fromisoformat(str(day))


def week_start(ts) -> Column:
    """The Monday on or before the date of ``ts``, as a DATE."""
    return F.trunc(F.to_date(_col(ts)), "week")


def weekday_position(day_name) -> Column:
    """1 for Monday through 7 for Sunday; NULL for anything else."""
    pos = F.array_position(F.array(*[F.lit(d) for d in DAY_NAMES]), _col(day_name))
    return F.when(pos > 0, pos.cast("int"))


def calendar_columns(ts) -> list[Column]:
    """hour_of_day, day_of_week, month and year of a UTC timestamp."""
    ts = _col(ts)
    return [
        F.hour(ts).cast("int").alias("hour_of_day"),
        F.date_format(ts, "EEEE").alias("day_of_week"),
        F.date_format(ts, "yyyy-MM").alias("month"),
        F.year(ts).cast("int").alias("year"),
    ]


# A full date, then a time of hours, minutes and seconds, the later ones optional, then an offset.
# A point or a comma comes before fractions of a second.
# A date alone is its midnight. Spark's parser accepts zone names, single digits and blanks too.
ISO_TIME = r"\A\d{4}-\d{2}-\d{2}([T ]\d{2}(:\d{2}(:\d{2}([.,]\d+)?)?)?(Z|[+-]\d{2}(:?\d{2})?)?)?\z"


def parse_iso_time(text) -> Column:
    """Parse ISO-8601 text to the UTC instant as TIMESTAMP_NTZ; NULL when it does not parse.

    An offset is converted to UTC; text without an offset is UTC already.
    """
    text = _col(text)
    minutes = F.regexp_replace(text, r"^(.{10}[T ]\d{2})(?=Z|[+-]|$)", "$1:00")
    seconds = F.regexp_replace(minutes, r"^(.{10}[T ]\d{2}:\d{2})(?=Z|[+-]|$)", "$1:00")
    seconds = F.replace(seconds, F.lit(","), F.lit("."))
    return F.when(text.rlike(ISO_TIME), seconds.try_cast("timestamp").cast("timestamp_ntz"))


# Hour files are named YYYY-MM-DD-H.json.gz, the hour not zero-padded, under any folder.
FILE_HOUR_PATTERN = r"(\d{4}-\d{2}-\d{2})-(\d{1,2})\.json\.gz$"


def file_date(file_name) -> Column:
    return F.regexp_extract(_col(file_name), FILE_HOUR_PATTERN, 1).try_cast("date")


def file_hour_of_day(file_name) -> Column:
    h = F.regexp_extract(_col(file_name), FILE_HOUR_PATTERN, 2)
    return F.when(h != "", h.cast("int"))


def file_hour(file_name) -> Column:
    """The start of the hour that a file name carries, as TIMESTAMP_NTZ."""
    return F.timestamp_add("HOUR", file_hour_of_day(file_name), file_date(file_name).cast("timestamp_ntz"))


def arrival_columns(file_name="file_name", line_no="line_no") -> list[Column]:
    """Columns that order arrivals: file hour, then file name, then line number."""
    return [file_hour(file_name).alias("file_hour"), _col(file_name), _col(line_no)]


def top_k(df: DataFrame, n: int | None, *order: Column) -> DataFrame:
    """The first ``n`` rows by ``order``; all rows, ordered, when ``n`` is None."""
    ordered = df.orderBy(*order)
    return ordered if n is None else ordered.limit(n)


def owner_of(repo_name) -> Column:
    """Text before the first '/', or '' when the name has none."""
    name = _col(repo_name)
    return F.when(name.contains("/"), F.substring_index(name, "/", 1)).otherwise(F.lit(""))


def short_name(repo_name, width: int = 15) -> Column:
    """Text after the last '/', cut to ``width`` characters."""
    return F.substring(F.substring_index(_col(repo_name), "/", -1), 1, width)


def is_bot(login) -> Column:
    return _col(login).endswith("[bot]")


def is_person(login) -> Column:
    """A login that names a human contributor: not NULL, not '' and without the bot suffix."""
    login = _col(login)
    return login.isNotNull() & (login != "") & ~login.endswith("[bot]")


def parsed_payload(payload="payload") -> Column:
    """The payload text as a VARIANT; NULL when it isn't JSON."""
    return F.try_parse_json(_col(payload))


def json_integer(v: Column, path: str) -> Column:
    """The value at ``path`` when it is a JSON integer, else NULL."""
    x = F.try_variant_get(v, path, "variant")
    return F.when(F.schema_of_variant(x) == "BIGINT", F.try_variant_get(x, "$", "long"))
