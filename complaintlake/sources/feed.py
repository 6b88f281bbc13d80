"""The daily complaint feed: validation, quarantine and normalization of hit lines.

Each feed line holds one JSON hit whose ``_source`` object carries the
complaint record. Payloads are parsed into Spark's VARIANT type and read
with a declared schema in which every field is itself a variant, so an absent
field, a JSON null, the number 0 and the string "0" stay distinguishable.
All of it runs as built-in expressions on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from complaintlake.operators.keys import fits_broadcast
from complaintlake.session import session_conf, written
from complaintlake.sources.tables import LANDING_TEXT_COLUMNS

# Landing columns read from a differently named feed field; every other
# landing column reads the feed field of the same name.
FEED_FIELD_RENAMES: dict[str, str] = {
    "consumer_complaint_narrative": "complaint_what_happened",
    "company_response_to_consumer": "company_response",
    "timely_response": "timely",
}


def feed_field(column: str) -> str:
    return FEED_FIELD_RENAMES.get(column, column)


# Declared schema of a hit's _source object: the fields the landing table keeps.
SOURCE_SCHEMA = "struct<" + ", ".join(f"{feed_field(c)}: variant" for c in LANDING_TEXT_COLUMNS) + ">"

# Validation reasons, in the order they are tested.
REASONS: tuple[str, ...] = ("http_status", "empty", "malformed", "no_source")


def parsed_json(text: Column) -> Column:
    """The value of a text that is one valid JSON value and nothing else; NULL for any other text.

    The parser stops after the first value and would ignore what follows. So the
    text is parsed as the first element of a list whose second one is the text's
    own digest: no text can end the list early and still show that digest.
    """
    both = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), F.md5(text), F.lit('"]')))
    return F.when(F.try_variant_get(both, "$[1]", "string") == F.md5(text), F.try_variant_get(both, "$[0]", "variant"))


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Adds ``_doc`` (the parsed payload, NULL when malformed) and ``_source`` (declared struct). Of a repeated key the last value counts."""
    with session_conf(lines.sparkSession, "spark.sql.variant.allowDuplicateKeys", "true"):
        parsed = lines.withColumn("_doc", parsed_json(F.col("payload")))
    return parsed.withColumn("_source", F.try_variant_get(F.col("_doc"), "$._source", SOURCE_SCHEMA))


def reason(parsed: DataFrame) -> Column:
    """Why a parsed line is not a usable hit, or NULL when it is one."""
    return (
        F.when(F.col("http_status") != 200, "http_status")
        .when(F.coalesce(F.col("payload"), F.lit("")).rlike(r"^\s*$"), "empty")
        .when(F.col("_doc").isNull(), "malformed")
        .when(F.col("_source").isNull(), "no_source")
    )


def validated_lines(lines: DataFrame) -> DataFrame:
    """Lines with their validation ``reason`` (NULL for usable hits)."""
    parsed = parsed_lines(lines)
    return parsed.withColumn("reason", reason(parsed))


def quarantine(lines: DataFrame) -> DataFrame:
    """Every line that is not a usable hit, with the first reason that applies."""
    return (
        validated_lines(lines)
        .where(F.col("reason").isNotNull())
        .select("line_id", "run_id", "fetch_day", "http_status", "reason")
    )


# A JSON text up to its next number outside of strings, and that number.
NEXT_NUMBER = r'\G((?:[^"0-9-]|"(?:[^"\\]|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'


def sent_text(field: str, payload: Column) -> Column:
    """A _source field's JSON text as it was sent, without white space between its parts."""
    schema = f"struct<_source: struct<`{field}`: string>>"
    return F.from_json(payload, schema).getField("_source").getField(field)


def landing_value(field: str) -> Column:
    """A field of a parsed line's _source as landing text.

    Absent, null, '', false, 0, [] and {} give ''; a string is kept exactly;
    anything else gives its compact JSON text, with keys in the order sent.
    """
    value = F.col(f"_source.{field}")
    kind = F.schema_of_variant(value)
    text = sent_text(field, F.col("payload"))
    # As a quoted string, a number keeps its digits.
    number = sent_text(field, F.regexp_replace("payload", NEXT_NUMBER, '$1"$2"'))
    return (
        F.when(value.isNull() | F.is_variant_null(value), F.lit(""))
        .when(kind == "STRING", F.try_variant_get(value, "$", "string"))
        .when(kind == "BOOLEAN", F.when(F.try_variant_get(value, "$", "boolean"), F.lit("true")).otherwise(F.lit("")))
        .when(kind.startswith("ARRAY") | kind.startswith("OBJECT"), F.when(text.isin("[]", "{}"), F.lit("")).otherwise(text))
        .when(F.try_variant_get(value, "$", "double") == 0, F.lit(""))
        .when(kind == "BIGINT", F.to_json(value))
        .otherwise(number)
    )


def read_lines(lines: DataFrame) -> DataFrame:
    """Every line with its validation ``reason`` and, where its payload holds a record, the 18 landing columns as text.

    Payloads are parsed once here. Jobs that need a run's status and its records
    keep this frame, rather than the lines.
    """
    parsed = validated_lines(lines)
    usable = F.col("_source").isNotNull()
    return parsed.select(
        "line_id",
        "run_id",
        "run_day",
        "fetch_day",
        "fetched_at",
        "reason",
        usable.alias("has_record"),
        *[F.when(usable, landing_value(feed_field(c))).alias(c) for c in LANDING_TEXT_COLUMNS],
    )


def normalize_records(lines: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per line whose payload holds a record: line_id, run_id, fetch_day and the 18 landing columns as text.

    The HTTP status decides whether a run may be applied, not whether a payload can be read.
    """
    usable = parsed_lines(lines).where(F.col("_source").isNotNull())
    return usable.select(
        "line_id",
        "run_id",
        "fetch_day",
        *[landing_value(feed_field(c)).alias(c) for c in LANDING_TEXT_COLUMNS],
        *extra,
    )


def run_status(read: DataFrame) -> DataFrame:
    """One row per run of lines as ``read_lines`` gives them: its day, line and bad-line counts and whether it may be applied."""
    return read.groupBy("run_id").agg(
        F.min("run_day").alias("run_day"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("reason").isNotNull()).alias("bad_lines"),
    ).withColumn("valid", F.col("bad_lines") == 0)


def valid_run_records(lines: DataFrame) -> DataFrame:
    """Normalized hits of runs in which every line is usable. The parsed lines are stored once, then read for both questions."""
    read = written(read_lines(lines), "feed-records")
    bad = read.where(F.col("reason").isNotNull()).select("run_id").distinct()
    side = F.broadcast(bad) if fits_broadcast(bad) else bad
    return read.join(side, "run_id", "left_anti").drop("reason", "has_record")


def run_audit(lines: DataFrame) -> DataFrame:
    """One audit row per run: size, bad lines, hits, distinct ids, fetch days, time span and status."""
    checked = validated_lines(lines)
    ok = F.col("reason").isNull()
    cid = F.when(ok, landing_value("complaint_id"))
    return checked.groupBy("run_id").agg(
        F.min("run_day").alias("run_day"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~ok).alias("bad_lines"),
        F.count_if(ok).alias("hits"),
        F.countDistinct(cid).alias("distinct_ids"),
        F.min("fetch_day").alias("first_fetch_day"),
        F.max("fetch_day").alias("last_fetch_day"),
        F.min("fetched_at").alias("started_at"),
        F.max("fetched_at").alias("ended_at"),
    ).withColumn("status", F.when(F.col("bad_lines") == 0, "applied").otherwise("rejected"))


def trimmed_id(column: str = "complaint_id") -> Column:
    """A complaint id text with surrounding white space removed."""
    return F.regexp_replace(F.col(column), r"^\s+|\s+$", "")
