"""Decode, validate, encode, stamp and reshape post records.

All of these are narrow projections: they run per row inside one task,
equally on a batch frame or a streaming one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postsieve.functions import records as R
from postsieve.functions.timefmt import MICROS_FORMAT, format_utc
from postsieve.schemas import RECORD_KEYS, TABLE_COLUMNS, TABLE_TYPES


def keep_last_of_repeated_keys(spark: SparkSession) -> None:
    """Read JSON objects with a repeated key by its last value, instead of rejecting them."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def with_payload_check(raw: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``_obj`` (the payload object) and ``reason`` (null for a good record).

    The payload is cast to text and parsed once; the checks run in order:
    null payload, invalid UTF-8, not strict JSON, not an object, and a
    ``text`` that is missing, null or not a string. Of a repeated key the last
    value counts, which is a setting of the session. Both columns come out of
    one generator, so a later filter on ``reason`` is not pushed below the
    parse (which would parse every payload twice).
    """
    keep_last_of_repeated_keys(raw.sparkSession)
    value = F.col(value_col)
    text = value.cast("string")
    utf8 = F.is_valid_utf8(text)
    # The parser ignores what follows a first value; inside an array with an end mark, nothing can.
    wrapped = F.when(utf8, F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"~end~"]')))).try_cast("array<variant>")
    df = raw.withColumn("_utf8", utf8).withColumn("_w", wrapped)
    df = df.withColumn("_v", F.when((F.size("_w") == 2) & (F.get("_w", F.lit(1)).try_cast("string") == "~end~"),
                                    F.get("_w", F.lit(0))))
    obj = F.col("_v").try_cast("map<string,variant>")
    df = df.withColumn("_obj", obj)
    reason = (F.when(value.isNull(), F.lit("null_payload"))
              .when(~F.col("_utf8"), F.lit("invalid_utf8"))
              .when(F.col("_v").isNull(), F.lit("not_json"))
              .when(F.col("_obj").isNull(), F.lit("not_object"))
              .when(F.coalesce(F.schema_of_variant(F.col("_obj")["text"]), F.lit("")) != "STRING",
                    F.lit("bad_text")))
    keep = [c for c in raw.columns]
    checked = F.inline(F.array(F.struct(reason.alias("reason"), F.col("_obj").alias("_obj"))))
    return df.select(*keep, checked)


def decoded_fields(stage_keys: list[str] | None = None) -> list[Column]:
    stage_keys = stage_keys or []
    cols = R.record_columns(F.col("value").cast("string"), F.col("_obj"), stage_keys)
    return ([cols[k].alias(k) for k in RECORD_KEYS] + [cols["overflow"].alias("overflow")]
            + [cols[k].alias(k) for k in stage_keys])


def checked_records(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every message of a topic, so that one pass over it can both publish and quarantine.

    Columns: msg_id, the source's partition and offset (null without them), the
    payload ``value``, the ``reason`` for which it is no record, and the columns of
    ``decode_records``, all null where there is a reason. ``keep`` carries more
    input columns along.
    """
    checked = with_payload_check(raw)
    good = F.col("reason").isNull()
    place = [F.col(c) if c in raw.columns else F.lit(None).cast(kind).alias(c)
             for c, kind in (("partition", "int"), ("offset", "long"))]
    fields = R.record_columns(F.when(good, F.col("value").cast("string")), F.when(good, F.col("_obj")))
    return checked.select("msg_id", *place, *(keep or []), "value", "reason", *[fields[k].alias(k) for k in [*RECORD_KEYS, "overflow"]])


def decode_records(raw: DataFrame, keep: list[str] | None = None,
                   stage_keys: list[str] | None = None) -> DataFrame:
    """Good records of a topic as typed post records.

    Columns: msg_id, text, author, link, created_at, social_media, type,
    extras (JSON text), injected_to_raw_at, overflow (unknown top-level keys
    as a JSON object), then any ``stage_keys``. ``keep`` carries more input
    columns along.
    """
    keep = keep or []
    checked = with_payload_check(raw)
    return (checked.where(F.col("reason").isNull())
            .select("msg_id", *keep, *decoded_fields(stage_keys=stage_keys)))


def decode_published(messages: DataFrame, stage_keys: list[str] | None = None) -> DataFrame:
    """Records of a topic this engine published: every JSON object, null text included.

    Ingest publishes posts whose text is null (a deleted body, an empty
    tweet); reading such a topic back keeps them, unlike ``decode_records``,
    which applies the stream's quarantine rule.
    """
    checked = with_payload_check(messages)
    ok = F.col("reason").isNull() | (F.col("reason") == "bad_text")
    return checked.where(ok).select("msg_id", *decoded_fields(stage_keys=stage_keys))


def route_errors(raw: DataFrame) -> DataFrame:
    """Rows that are not valid records, with their payload bytes and the first failing check."""
    checked = with_payload_check(raw)
    return (checked.where(F.col("reason").isNotNull())
            .select("msg_id", "partition", "offset", "value", "reason"))


def split_records(raw: DataFrame, keep: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """(good records, quarantine) from one payload check."""
    keep = keep or []
    checked = with_payload_check(raw)
    good = checked.where(F.col("reason").isNull()).select("msg_id", *keep, *decoded_fields())
    bad = (checked.where(F.col("reason").isNotNull())
           .select("msg_id", *[c for c in ("partition", "offset") if c in raw.columns], "value", "reason"))
    return good, bad


def encode_records(records: DataFrame, stage: dict[str, Column] | None = None) -> Column:
    """JSON payload of decoded records: every known key written, unknown keys restored.

    Stage keys present as columns (cleaned text, flag, stamps) are written
    too; ``stage`` adds or overrides some of them (e.g. a new stamp).
    """
    fields = {k: F.col(k) for k in RECORD_KEYS}
    stage_cols = {k: F.col(k) for k in R.STAGE_KEYS if k in records.columns}
    stage_cols.update(stage or {})
    overflow = F.col("overflow") if "overflow" in records.columns else None
    return R.encode_payload(fields, overflow, stage_cols)


def stamp_stage(records: DataFrame, stage: str, clock: Column | None = None) -> DataFrame:
    """Set or overwrite ``injected_to_<stage>_at`` with the clock (UTC now by default)."""
    clock = clock if clock is not None else F.current_timestamp()
    return records.withColumn(f"injected_to_{stage}_at", clock)


def stamp_text(c: Column) -> Column:
    """The wire form of a stamp: six fraction digits, UTC."""
    return format_utc(c, MICROS_FORMAT)


def tag_attempt(records: DataFrame, tag: str) -> DataFrame:
    """Set or overwrite ``extras.attempt``; a null or missing ``extras`` becomes an object."""
    return records.withColumn("extras", R.set_key(F.col("extras"), "attempt", F.lit(tag)))


def fold_extras(records: DataFrame) -> Column:
    """``extras`` with every key that has no table column merged in, as JSON text.

    Starts from the record's extras (empty when null), then adds
    ``is_hate_speech`` and each unknown top-level key; on a clash the
    top-level value wins, and a computed one over one that the payload brought.
    The merge is shallow.
    """
    base = R.object_values(F.col("extras"))
    top = F.create_map().cast("map<string,string>")
    if "overflow" in records.columns:
        top = R.object_values(F.col("overflow"))
    extra_cols = [c for c in records.columns
                  if c not in TABLE_COLUMNS and c not in ("msg_id", "overflow", "_obj")]
    top = F.map_filter(top, lambda k, v: ~k.isin(TABLE_COLUMNS + extra_cols))
    if extra_cols:
        pairs = []
        for c in extra_cols:
            pairs += [F.lit(c), R.value_text(F.col(c))]
        top = F.map_concat(top, F.create_map(*pairs))
    merged = F.transform(F.array(top), lambda t: F.map_concat(
        F.map_filter(base, lambda k, v: ~F.map_contains_key(t, k)), t))
    return R.object_text(F.get(merged, F.lit(0)))


def project_columns(records: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """The 12 post-table columns in order; a missing one is NULL; extras folded."""
    carry = carry or []
    cols = [F.col(c) for c in carry]
    for c in TABLE_COLUMNS:
        if c == "extras":
            cols.append(fold_extras(records.drop(*carry)).alias("extras"))
        elif c in records.columns:
            cols.append(F.col(c).cast(TABLE_TYPES[c]).alias(c))
        else:
            cols.append(F.lit(None).cast(TABLE_TYPES[c]).alias(c))
    return records.select(*cols)
