"""Validation, flattening and content de-duplication of raw events.

Every raw line gets exactly one status:

* ``malformed`` - the text is not exactly one complete JSON value;
* ``invalid``   - the value is not an object, lacks one of the keys ``id``, ``type``,
  ``repo``, ``actor``, ``created_at``, or ``repo`` is not an object holding ``name``
  (presence decides, not null);
* ``dropped``   - ``id`` is null, ``repo.name`` is not text, ``actor`` or ``org`` is
  present but not an object, or ``created_at`` is not an ISO-8601 date-time;
* ``ok``        - the event is accepted and flattened.

The JSON is parsed once into a VARIANT, which tells an absent key from a JSON null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repopulse.functions.expressions import calendar_columns, file_hour, owner_of, parse_iso_time

# Checks in the order they are applied; a rejected event is reported with the first that fails.
REASONS = [
    "not_json",
    "not_object",
    "missing_id",
    "missing_type",
    "missing_repo",
    "missing_actor",
    "missing_created_at",
    "repo_not_object",
    "repo_without_name",
    "null_id",
    "bad_repo_name",
    "bad_actor",
    "bad_org",
    "bad_created_at",
]
STATUS_OF_REASON = {"not_json": "malformed"}
STATUS_OF_REASON.update({r: "invalid" for r in REASONS[1:9]})
STATUS_OF_REASON.update({r: "dropped" for r in REASONS[9:]})
STATUSES = ["malformed", "invalid", "dropped", "ok"]

FLAT_COLUMNS = [
    "event_id",
    "event_type",
    "repo_name",
    "repo_owner",
    "actor_login",
    "org_login",
    "created_at",
    "is_public",
    "payload",
    "raw_event",
    "hour_of_day",
    "day_of_week",
    "month",
    "year",
]


def complete_json(text: Column) -> Column:
    """True when ``text`` is exactly one complete JSON value, white space around it allowed.

    Spark's JSON parsers stop after the first value and ignore what follows, so the text is
    also parsed inside ``[...]`` (where trailing text other than ``]`` fails) and inside
    ``{"k": ...}`` (where a trailing ``]`` fails).
    """
    in_array = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    in_object = F.json_object_keys(F.concat(F.lit('{"k":'), text, F.lit("}"))).isNotNull()
    return in_array & in_object


def parse_line(text: Column) -> Column:
    """The VARIANT of a raw line, or NULL when the line is not one complete JSON value."""
    return F.when(complete_json(text), F.try_parse_json(text))


def _get(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "variant")


def _present(v: Column, path: str) -> Column:
    return _get(v, path).isNotNull()


def _is_object(x: Column) -> Column:
    return F.schema_of_variant(x).startswith("OBJECT")


def event_time(v: Column) -> Column:
    return parse_iso_time(F.try_variant_get(v, "$.created_at", "string"))


def rejection_reason(v: Column, top_is_object: Column) -> Column:
    """The first failed check of a parsed event, NULL when the event is accepted."""
    repo, actor, org = _get(v, "$.repo"), _get(v, "$.actor"), _get(v, "$.org")
    return (
        F.when(v.isNull(), "not_json")
        .when(~top_is_object, "not_object")
        .when(~_present(v, "$.id"), "missing_id")
        .when(~_present(v, "$.type"), "missing_type")
        .when(repo.isNull(), "missing_repo")
        .when(actor.isNull(), "missing_actor")
        .when(~_present(v, "$.created_at"), "missing_created_at")
        .when(~_is_object(repo), "repo_not_object")
        .when(~_present(v, "$.repo.name"), "repo_without_name")
        .when(F.is_variant_null(_get(v, "$.id")), "null_id")
        .when(F.schema_of_variant(_get(v, "$.repo.name")) != "STRING", "bad_repo_name")
        .when(~_is_object(actor), "bad_actor")
        .when(org.isNotNull() & ~_is_object(org), "bad_org")
        .when(event_time(v).isNull(), "bad_created_at")
    )


def status_of(reason: Column) -> Column:
    status = F.lit("ok")
    cases = None
    for name in ("malformed", "invalid", "dropped"):
        members = [r for r, s in STATUS_OF_REASON.items() if s == name]
        cases = (F if cases is None else cases).when(reason.isin(members), name)
    return cases.otherwise(status)


def classify_lines(lines: DataFrame, text: str = "line") -> DataFrame:
    """Add ``_v`` (the parsed line), ``reason`` and ``status`` to each raw line."""
    t = F.col(text)
    # The parse is the output of a one-row generator: filters on the status are then kept
    # above it, instead of being pushed down with the parse inlined into every check.
    parsed = lines.select("*", F.explode(F.array(parse_line(t))).alias("_v"))
    top_is_object = t.rlike(r"^\s*\{")
    return parsed.withColumn("reason", rejection_reason(F.col("_v"), top_is_object)).withColumn(
        "status", status_of(F.col("reason"))
    )


def classify_values(df: DataFrame, value: str) -> DataFrame:
    """Like :func:`classify_lines` for a column that already holds parsed JSON values."""
    v = F.col(value)
    parsed = df.withColumn("_v", v)
    return parsed.withColumn("reason", rejection_reason(F.col("_v"), _is_object(F.col("_v")))).withColumn(
        "status", status_of(F.col("reason"))
    )


def flat_columns(v: Column, raw: Column) -> list[Column]:
    """The flattened event columns of an accepted event ``v`` whose text is ``raw``."""
    name = F.try_variant_get(v, "$.repo.name", "string")
    created = event_time(v)
    login = F.when(~_present(v, "$.actor.login"), F.lit("")).otherwise(
        F.try_variant_get(v, "$.actor.login", "string")
    )
    org = F.when(~_present(v, "$.org.login"), F.lit("")).otherwise(F.try_variant_get(v, "$.org.login", "string"))
    public = F.when(~_present(v, "$.public"), F.lit(True)).otherwise(F.try_variant_get(v, "$.public", "boolean"))
    payload = F.when(~_present(v, "$.payload"), F.lit("{}")).otherwise(F.to_json(_get(v, "$.payload")))
    return [
        F.try_variant_get(v, "$.id", "string").alias("event_id"),
        F.try_variant_get(v, "$.type", "string").alias("event_type"),
        name.alias("repo_name"),
        owner_of(name).alias("repo_owner"),
        login.alias("actor_login"),
        org.alias("org_login"),
        created.alias("created_at"),
        public.alias("is_public"),
        payload.alias("payload"),
        raw.alias("raw_event"),
    ]


# JSON text as Spark prints it, in parts: strings, numbers and what stands between them.
_PARTS = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"|-?\d+(?:\.\d+)?(?:E-?\d+)?|[^"\d-]+'
# A number with a fraction or an exponent; only those have more than one spelling.
_SPELLED = r"[\[:,]-?\d+[.E]"


def _plain_number(text: Column) -> Column:
    """A printed number without needless zeros: digits alone if it is whole, else digits and an exponent."""
    part = lambda pattern: F.regexp_extract(text, pattern, 1)
    fraction = part(r"\.(\d+)")
    digits = F.ltrim(F.concat(part(r"^-?(\d+)"), fraction), F.lit("0"))
    kept = F.rtrim(digits, F.lit("0"))
    exponent = F.coalesce(part(r"E(-?\d+)").try_cast("int"), F.lit(0)) - F.length(fraction) + F.length(digits) - F.length(kept)
    size = F.when(exponent >= 0, F.concat(kept, F.repeat(F.lit("0"), exponent))).otherwise(F.concat(kept, F.lit("E"), exponent))
    return F.when(kept == "", "0").otherwise(F.concat(part("^(-?)"), size))


def content_key(v: Column) -> Column:
    """Digest of an event's content: keys sorted at every depth, numbers by value, no white space."""

    def digest(text: Column) -> Column:
        parts = F.transform(F.regexp_extract_all(text, F.lit(_PARTS), F.lit(0)), lambda part: F.when(part.rlike(r"^-?\d.*[.E]"), _plain_number(part)).otherwise(part))
        return F.md5(F.when(text.rlike(_SPELLED), F.array_join(parts, "")).otherwise(text))

    # As the element of an array, the text is printed once for all its uses.
    return F.get(F.transform(F.array(F.to_json(v)), digest), F.lit(0))


def flatten(classified: DataFrame, keep: list[str], raw: Column | None = None) -> DataFrame:
    """Flatten the accepted rows of a classified frame, keeping the columns in ``keep``.

    Adds ``content_key`` for de-duplication; calendar columns come from ``created_at``.
    """
    v = F.col("_v")
    raw = F.col("line") if raw is None else raw
    ok = classified.filter(F.col("status") == "ok")
    flat = ok.select(*keep, *flat_columns(v, raw), content_key(v).alias("content_key"))
    return flat.select(*keep, *FLAT_COLUMNS[:10], *calendar_columns("created_at"), "content_key")


def flatten_lines(lines: DataFrame) -> DataFrame:
    """Accepted archive lines as flat events, with ``file_hour`` for arrival order."""
    return accepted(assess_lines(lines))


def assess_lines(lines: DataFrame) -> DataFrame:
    """Every raw line with its status and reason and, for accepted lines, the flat event.

    The line is parsed once; the result holds no VARIANT, so it can be materialized and
    read by the status counts, the quarantine and the load alike. The raw text is kept
    once, as ``line``; :func:`accepted` names it ``raw_event``.
    """
    classified = classify_lines(lines)
    v = F.col("_v")
    ok = F.col("status") == "ok"
    names = FLAT_COLUMNS[:9]
    cols = flat_columns(v, F.col("line"))[:9]
    assessed = classified.select(
        "file_name",
        "line_no",
        "line",
        "status",
        "reason",
        *[F.when(ok, c).alias(n) for c, n in zip(cols, names)],
        F.when(ok, content_key(v)).alias("content_key"),
    )
    return assessed.select(
        "file_name",
        "line_no",
        "line",
        "status",
        "reason",
        *names,
        *calendar_columns("created_at"),
        "content_key",
        file_hour("file_name").alias("file_hour"),
    )


def accepted(assessed: DataFrame) -> DataFrame:
    """The accepted rows of :func:`assess_lines` as flat events, without the rejection columns."""
    ok = assessed.filter(F.col("status") == "ok")
    return ok.select(
        "file_name", "line_no", *FLAT_COLUMNS[:9], F.col("line").alias("raw_event"), *FLAT_COLUMNS[10:], "content_key", "file_hour"
    )


def first_arrivals(flat: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Keep, for each value of ``key``, the row that is first by ``order``.

    A minimum over a struct whose leading fields are the order columns: partial
    aggregation collapses each group inside every map task before the shuffle, so a group
    holding a large share of all rows never gathers in one task.
    """
    rest = [c for c in flat.columns if c not in order and c != key]
    picked = flat.groupBy(key).agg(F.min(F.struct(*order, *rest)).alias("_w"))
    return picked.select(key, "_w.*").select(*flat.columns)


def last_arrivals(flat: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Keep, for each value of ``key``, the row that is last by ``order``."""
    rest = [c for c in flat.columns if c not in order and c != key]
    picked = flat.groupBy(key).agg(F.max(F.struct(*order, *rest)).alias("_w"))
    return picked.select(key, "_w.*").select(*flat.columns)


ARCHIVE_ORDER = ["file_hour", "file_name", "line_no"]


def dedup_content(flat: DataFrame, order: list[str] = ARCHIVE_ORDER) -> DataFrame:
    """The first arrival of each distinct event content; same id with other content stays."""
    return first_arrivals(flat, "content_key", order)


def status_counts(classified: DataFrame) -> DataFrame:
    """Lines per status."""
    return classified.groupBy("status").agg(F.count(F.lit(1)).alias("line_count"))


def rejects(classified: DataFrame) -> DataFrame:
    """Every rejected line with its status and first failed check."""
    return classified.filter(F.col("status") != "ok").select("file_name", "line_no", "line", "status", "reason")


def duplicate_audit(flat: DataFrame) -> DataFrame:
    """Event ids seen on two or more accepted lines: copies, distinct contents, first and last file."""
    arrival = F.struct("file_hour", "file_name", "line_no")
    grouped = flat.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("content_key").alias("distinct_contents"),
        F.min(arrival).alias("_first"),
        F.max(arrival).alias("_last"),
    )
    return grouped.filter(F.col("copies") >= 2).select(
        "event_id",
        "copies",
        "distinct_contents",
        F.col("_first.file_name").alias("first_file"),
        F.col("_last.file_name").alias("last_file"),
    )


LATENESS_BUCKETS = ["early", "on_time", "late_under_1h", "late_1h_to_24h", "late_over_24h"]


def late_event_report(flat: DataFrame) -> DataFrame:
    """Accepted events by how long before their file's hour they were created."""
    delay_us = F.unix_micros(F.col("file_hour").cast("timestamp")) - F.unix_micros(F.col("created_at").cast("timestamp"))
    hour_us = 3600 * 1_000_000
    bucket = (
        F.when(delay_us <= -hour_us, "early")
        .when(delay_us <= 0, "on_time")
        .when(delay_us <= hour_us, "late_under_1h")
        .when(delay_us <= 24 * hour_us, "late_1h_to_24h")
        .otherwise("late_over_24h")
    )
    seconds = ((delay_us - F.pmod(delay_us, F.lit(1_000_000))) / 1_000_000).cast("long")
    per_bucket = (
        flat.select(bucket.alias("bucket"), seconds.alias("delay_s"))
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("event_count"), F.max("delay_s").alias("max_delay_seconds"))
    )
    spark = flat.sparkSession
    buckets = spark.createDataFrame([(b, i) for i, b in enumerate(LATENESS_BUCKETS)], "bucket string, pos int")
    joined = F.broadcast(buckets).join(per_bucket, "bucket", "left")
    late = F.col("bucket").startswith("late")
    return joined.orderBy("pos").select(
        "bucket",
        F.coalesce("event_count", F.lit(0)).cast("long").alias("event_count"),
        F.when(late, F.col("max_delay_seconds")).cast("long").alias("max_delay_seconds"),
    )
