"""Decoding the JSON payload of an ack record with built-in expressions.

The payload is parsed once into an ordered ``map<string, variant>``: its entries
keep members in document order, repeated names included, and each variant value
keeps its JSON type. A single ``aggregate`` fold over the entries then picks, for
every field, the last member among its spellings. That answers every decoding rule
with one parse per record:

* a field has two spellings and the *last* member among them wins, even if null;
* scalars become their JSON text (the number 123 becomes '123', and 1.50 stays '1.50');
* an object or array where a scalar is expected makes the record malformed;
* invalid JSON (single quotes included), a non-object, null or empty text is malformed,
  and so is an object with more text behind it.

Numbers with a fraction, an exponent or very many digits, and payloads with inner braces
or text behind the object, are rare; only they are looked at a second time.

Most payloads need none of this. :func:`common_fields` reads just the known members as text,
which takes a fraction of the time, and tells when that answers the rules above. Only the
other payloads take the full way (:func:`decode_common_first`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Payload fields with their two accepted member names (snake_case, camelCase).
DUAL_SPELLED_FIELDS = {
    "req_id": ("req_id", "reqId"),
    "structure_id": ("structure_id", "structureId"),
    "source_id": ("source_id", "sourceId"),
    "license_id": ("license_id", "licenseId"),
    "expiry_date": ("expiry_date", "expiryDate"),
}
# Single-spelled payload member that supplies the device key when the record has none.
PAYLOAD_KEY_MEMBER = "key"

# Strict JSON: single-quoted strings and NaN are not JSON.
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}

# A number, behind other tokens and whole strings since the last one. Group 2 is its text.
NUMBER_OUTSIDE_TEXT = r'''\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*)'''

# An object of up to 64 members that are strings without escapes, whole numbers but zero, or booleans: parsed
# as text, they stay as written.
PLAIN_OBJECT = r'^\{(?:\s*+"[^"\\}]*+"\s*+:\s*+(?:"[^"\\}]*+"|-?+[1-9][0-9]*+|true|false)\s*+,?+){1,64}+\}\z'

MALFORMED = "malformed"
MISSING_ID = "missing_id"
OK = "ok"


def _picked_fields() -> dict[str, tuple[str, ...]]:
    fields = dict(DUAL_SPELLED_FIELDS)
    fields["payload_key"] = (PAYLOAD_KEY_MEMBER,)
    return fields


def is_container(variant_value: Column) -> Column:
    """True when a JSON value is an object or an array; false for scalars and null."""
    kind = F.schema_of_variant(variant_value)
    return F.coalesce(kind.startswith("OBJECT") | kind.startswith("ARRAY"), F.lit(False))


def as_text(variant_value: Column, payload: Column, names: tuple[str, ...]) -> Column:
    """A JSON scalar as text: strings unchanged, numbers and booleans as their JSON text.

    A variant keeps the value of a number but not how it was written. Where that can differ
    (fractions, exponents, very many digits and zero), all numbers of the payload are put in
    quotes and the member is read again, as the text that it now is.
    """
    text = variant_value.cast("string")
    quoted = F.map_entries(F.from_json(F.regexp_replace(payload, NUMBER_OUTSIDE_TEXT, '$1"$2"'), "map<string,string>", JSON_OPTIONS))
    written = F.try_element_at(F.filter(quoted, lambda member: member["key"].isin(*names)), F.lit(-1))["value"]
    kind = F.schema_of_variant(variant_value)
    return F.when(kind.rlike("^(DECIMAL|DOUBLE|FLOAT)") | ((kind != "STRING") & (text == "0")), written).otherwise(text)


def is_whole(payload: Column) -> Column:
    """Whether a text that starts with a JSON object holds nothing else but white space.

    The parser stops where the object ends. With anything behind it, the text cannot be
    both the only element of an array and the only member of an object.
    """
    element = F.from_json(F.concat(F.lit("["), payload, F.lit("]")), "array<string>", JSON_OPTIONS)
    member = F.from_json(F.concat(F.lit('{"all":'), payload, F.lit("}")), "map<string,string>", JSON_OPTIONS)
    return (F.when(F.instr(payload, "}") == F.length(payload), True)
            .otherwise(F.coalesce((F.size(element) == 1) & (F.size(member) == 1), F.lit(False))))


def members(payload: Column) -> Column:
    """The top-level members of a JSON object as ``array<struct<name, value_type>>``; null for any other text."""
    def value_type(value: Column) -> Column:
        kind = F.schema_of_variant(value)
        return (F.when(value.isNull() | F.is_variant_null(value), "null").when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean")
                .when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array").otherwise("number"))

    entries = F.map_entries(F.from_json(payload, "map<string,variant>", JSON_OPTIONS))
    return F.when(F.is_valid_utf8(payload) & is_whole(payload), F.transform(
        entries, lambda m: F.struct(m["key"].alias("name"), value_type(m["value"]).alias("value_type"))))


def last_member(entries: Column, name: str) -> Column:
    """The value of the last member with exactly this name among ``map_entries`` of a parsed payload."""
    return F.try_element_at(F.filter(entries, lambda member: member["key"] == name), F.lit(-1))["value"]


def scalar_text(value: Column, payload: Column, name: str) -> Column:
    """:func:`as_text` of a member, null for objects and arrays."""
    return F.when(~is_container(value), as_text(value, payload, (name,)))


def _status(picked: Column) -> Column:
    any_container = F.lit(False)
    for name in DUAL_SPELLED_FIELDS:
        any_container = any_container | is_container(picked[name])
    req_id = picked["req_id"]
    return (F.when(picked["_unparsed"], F.lit(MALFORMED))
            .when(any_container, F.lit(MALFORMED))
            .when(req_id.isNull() | F.is_variant_null(req_id), F.lit(MISSING_ID))
            .otherwise(F.lit(OK)))


def decode_payload(value_text: Column) -> Column:
    """Decode a JSON payload with one parse and one pass over its members.

    Returns ``struct<status string, req_id string, structure_id string,
    source_id string, license_id string, expiry_date string, payload_key string>``.
    status is 'ok', 'missing_id' or 'malformed'. The field texts are those of the
    last member of each field; callers null them unless status is 'ok'. The whole
    struct comes from a single ``aggregate`` expression.
    """
    entries = F.when(is_whole(value_text), F.map_entries(F.from_json(value_text, "map<string,variant>", JSON_OPTIONS)))
    # Text that does not parse to an object yields a lone member with a null name,
    # which no parsed object can hold (map keys are never null).
    unparsed = F.array(F.struct(F.lit(None).cast("string").alias("key"),
                                F.lit(None).cast("variant").alias("value")))
    fields = _picked_fields()
    init = F.struct(F.lit(False).alias("_unparsed"),
                    *[F.lit(None).cast("variant").alias(name) for name in fields])

    def step(acc: Column, member: Column) -> Column:
        return F.struct(
            (acc["_unparsed"] | member["key"].isNull()).alias("_unparsed"),
            *[F.when(member["key"].isin(*names), member["value"]).otherwise(acc[name]).alias(name)
              for name, names in fields.items()])

    def finish(acc: Column) -> Column:
        return F.struct(_status(acc).alias("status"),
                        *[as_text(acc[name], value_text, names).alias(name) for name, names in fields.items()])

    return F.aggregate(F.coalesce(entries, unparsed), init, step, finish)


def common_fields(payload: Column) -> Column:
    """The known members of a payload as a struct of texts, one field for each spelling; the last of equal names counts."""
    names = [name for names in _picked_fields().values() for name in names]
    return F.from_json(payload, ", ".join(f"`{name}` string" for name in names), JSON_OPTIONS)


def decode_common_first(payload: Column, found: Column) -> Column:
    """:func:`decode_payload`, by way of ``found``, its :func:`common_fields`, wherever that gives the same.

    It does for a plain object with a request id and no field in both spellings. ``found`` should be a
    column of its own, for it is read many times.
    """
    common = payload.rlike(PLAIN_OBJECT) & (found["req_id"].isNotNull() | found["reqId"].isNotNull())
    for one, other in DUAL_SPELLED_FIELDS.values():
        common = common & (found[one].isNull() | found[other].isNull())
    texts = [F.coalesce(*[found[spelling] for spelling in names], F.lit(None)).alias(name) for name, names in _picked_fields().items()]
    return F.when(common, F.struct(F.lit(OK).alias("status"), *texts)).otherwise(decode_payload(payload))
