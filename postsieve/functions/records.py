"""JSON codec for post records, built on Spark's VARIANT type.

Payloads are parsed into a ``map<string, variant>``: known keys become typed
columns, unknown top-level keys are kept as a JSON object (``overflow``) with
their values as written (``true`` stays a boolean, ``1.0`` is not ``1``), and
the encoder writes them back at top level.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from postsieve.functions.timefmt import MICROS_FORMAT, SECONDS_FORMAT, format_utc, parse_utc
from postsieve.schemas import RECORD_KEYS

STRING_KEYS = ["text", "author", "link", "social_media", "type"]

# Reasons a payload is rejected, in the order the checks run.
REJECT_REASONS = ["null_payload", "invalid_utf8", "not_json", "not_object", "bad_text"]


def string_value(v: Column) -> Column:
    """A variant's string value; null when missing, JSON null or not a string."""
    return F.when(F.schema_of_variant(v) == "STRING", v.cast("string"))


def boolean_value(v: Column) -> Column:
    """A variant's boolean value; null when missing or not a boolean."""
    return F.when(F.schema_of_variant(v) == "BOOLEAN", v.cast("boolean"))


# Keys that later stages add to a record, with how each is typed on the wire.
STAGE_KEYS = {
    "preprocessed_text": "string",
    "injected_to_preprocessed_at": "stamp",
    "is_hate_speech": "boolean",
    "injected_to_result_at": "stamp",
    "injected_to_db_at": "stamp",
}


def _typed(v: Column, kind: str) -> Column:
    if kind == "string":
        return string_value(v)
    if kind == "stamp":
        return parse_utc(string_value(v), MICROS_FORMAT)
    if kind == "boolean":
        return boolean_value(v)
    raise ValueError(kind)


def as_object(json_text: Column) -> Column:
    """JSON object text as map<string, variant> (null for null, a non-object, or text after the object)."""
    # The parser ignores what follows a first value; inside an array with an end mark, nothing can.
    wrapped = F.try_parse_json(F.concat(F.lit("["), json_text, F.lit(',"~end~"]'))).try_cast("array<variant>")
    whole = F.filter(F.array(wrapped), lambda a: (F.size(a) == 2) & (F.get(a, F.lit(1)).try_cast("string") == "~end~"))
    return F.get(F.get(whole, F.lit(0)), F.lit(0)).try_cast("map<string,variant>")


def value_texts(json_text: Column, obj: Column) -> Column:
    """The JSON text of each value of an object, as map<string, string>.

    ``obj`` is the same object as variants. These tell strings from other
    values but rewrite numbers (1.0 as 1), so a number is taken from the text.
    """
    written = F.map_entries(F.from_json(json_text, "map<string,string>"))

    def text_of(entries: Column, key: Column, value: Column) -> Column:
        last = F.try_element_at(F.filter(entries, lambda entry: entry["key"] == key), F.lit(-1))
        return (F.when(F.is_variant_null(value), F.lit("null"))
                .when(F.schema_of_variant(value) == "STRING", F.to_json(value)).otherwise(last["value"]))

    # As an argument the entries are read once, not once per key.
    return F.get(F.transform(F.array(written), lambda entries: F.transform_values(
        obj, lambda key, value: text_of(entries, key, value))), F.lit(0))


def object_values(json_text: Column) -> Column:
    """``value_texts`` of an object given as text; empty for anything else."""
    return F.coalesce(value_texts(json_text, as_object(json_text)), F.create_map().cast("map<string,string>"))


def object_text(values: Column) -> Column:
    """The JSON object with the given value texts."""
    pairs = F.transform(F.map_entries(values), lambda entry: F.concat(
        F.to_json(entry["key"].cast("variant")), F.lit(":"), entry["value"]))
    return F.concat(F.lit("{"), F.array_join(pairs, ","), F.lit("}"))


def value_text(c: Column) -> Column:
    """A column's value as JSON text, ``null`` for null."""
    return F.coalesce(F.to_json(c.cast("variant")), F.lit("null"))


def record_columns(payload: Column, obj: Column, stage_keys: list[str] | None = None) -> dict[str, Column]:
    """Typed record fields from a payload, given as text and as an object.

    ``stage_keys`` names keys added by later stages (see ``STAGE_KEYS``) that
    are decoded as columns instead of staying in ``overflow``.
    """
    stage_keys = stage_keys or []
    cols = {k: string_value(obj[k]) for k in STRING_KEYS}
    cols["created_at"] = parse_utc(string_value(obj["created_at"]), SECONDS_FORMAT)
    cols["injected_to_raw_at"] = parse_utc(string_value(obj["injected_to_raw_at"]), MICROS_FORMAT)
    cols["extras"] = F.when(F.schema_of_variant(obj["extras"]) == "STRING", F.to_json(obj["extras"])).otherwise(
        F.from_json(payload, "extras string")["extras"])
    for k in stage_keys:
        cols[k] = _typed(obj[k], STAGE_KEYS[k])
    known = RECORD_KEYS + list(stage_keys)
    unknown = F.map_filter(obj, lambda k, v: ~k.isin(known))
    # Few records have such keys; only theirs are read from the text again.
    cols["overflow"] = F.when(F.size(unknown) == 0, "{}").otherwise(object_text(value_texts(payload, unknown)))
    return cols


def encode_payload(fields: dict[str, Column], overflow: Column | None = None,
                   stage: dict[str, Column] | None = None) -> Column:
    """Serialize a record as a JSON object text.

    ``fields`` holds the typed record columns (text, author, link, created_at,
    social_media, type, extras as JSON text, injected_to_raw_at). Every key is
    written, null or not; timestamps use the wire formats (stamps with six
    fraction digits); ``extras`` is written as an object. ``stage`` adds keys
    of later stages (see ``STAGE_KEYS``). Unknown keys in ``overflow`` go
    back to the top level.
    """
    entries = []
    for k in RECORD_KEYS:
        c = fields[k]
        if k == "created_at":
            v = value_text(format_utc(c, SECONDS_FORMAT))
        elif k == "injected_to_raw_at":
            v = value_text(format_utc(c, MICROS_FORMAT))
        elif k == "extras":
            v = F.when(F.try_parse_json(c).isNotNull(), c).otherwise("null")
        else:
            v = value_text(c)
        entries += [F.lit(k), v]
    for k, c in (stage or {}).items():
        entries += [F.lit(k), value_text(format_utc(c, MICROS_FORMAT) if STAGE_KEYS[k] == "stamp" else c)]
    known = F.create_map(*entries)
    if overflow is None:
        return object_text(known)
    taken = list(RECORD_KEYS) + list((stage or {}).keys())
    return object_text(F.map_concat(known, F.map_filter(object_values(overflow), lambda k, v: ~k.isin(taken))))


def set_key(json_obj: Column, key: str, value: Column) -> Column:
    """Set or overwrite one key of a JSON object text; anything but an object becomes one first."""
    kept = F.map_filter(object_values(json_obj), lambda k, v: k != key)
    return object_text(F.map_concat(kept, F.create_map(F.lit(key), value_text(value))))
