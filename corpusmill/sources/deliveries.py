"""Parse corpus files from DataFrame rows that hold each file's bytes in ``payload``.

Every parser passes a file's other columns through to each of its records. Malformed input is
reported in ``status`` and never fails the job.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegralType, StructField, StructType

from corpusmill import schemas

STATUS_OK = "ok"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_damage",
}

# Spark's from_csv drops or misreads some characters, including byte order marks, and cannot
# detect record boundaries. These patterns preserve every character.
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_UNQUOTED_PATTERN = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD_PATTERN = f"(?:{_QUOTED_PATTERN})?+{_UNQUOTED_PATTERN}"
_RECORD_PATTERN = rf"(?!\r?\n|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"


def decoded() -> Column:
    """Decode the payload as UTF-8, replacing invalid bytes with U+FFFD."""
    return F.make_valid_utf8(_payload_as_string())


def is_utf8() -> Column:
    """Check whether the payload is valid UTF-8."""
    return F.is_valid_utf8(_payload_as_string())


def parse_json_lines(
    files_df: DataFrame, schema: str = schemas.CORPUS_RECORD
) -> DataFrame:
    """Parse each non-blank line into ``status``, the ``schema`` fields and the raw ``record``.

    A line is valid if it is exactly one JSON object that matches the schema and has a non-null
    value for the schema's first field.
    """
    fields = StructType.fromDDL(schema)
    normalized_text = F.replace(decoded(), F.lit("\r\n"), F.lit("\n"))
    lines_df = files_df.withColumn(
        "record", F.explode(F.split(normalized_text, "\n"))
    ).drop("payload")

    # from_json ignores anything after the first value. To detect trailing content, wrap the line in
    # an array followed by a sentinel it cannot forge, and check that the sentinel is parsed second.
    sentinel = F.xxhash64("record").cast("string")
    wrapped_json = F.format_string('{"items":[%s,{"_seal":%s}]}', "record", sentinel)
    item_schema = StructType(list(fields)).add("_seal", "string")
    envelope_schema = (
        StructType().add("items", ArrayType(item_schema)).add("_damage", "string")
    )
    parsed_df = lines_df.filter(F.trim("record") != "").withColumn(
        "_parsed", F.from_json(wrapped_json, envelope_schema, _STRICT_JSON_OPTIONS)
    )
    record = F.get("_parsed.items", 0)
    next_item = F.get("_parsed.items", 1)
    is_valid = (
        F.col("_parsed._damage").isNull()
        & (next_item["_seal"] == sentinel)
        & record[fields.names[0]].isNotNull()
    )
    return _with_status(
        parsed_df, is_valid, {name: record[name] for name in fields.names}
    )


def parse_csv(
    files_df: DataFrame,
    schema: str = schemas.CORPUS_RECORD,
    has_header: Column | bool = True,
) -> DataFrame:
    """Parse each CSV data record into ``status``, the ``schema`` fields and the raw ``record``.

    Quoted fields may contain commas, line breaks and doubled quotes, and empty fields are null. A
    record is valid if it has exactly the schema's fields, each casts to its type, and the first is
    not null. For a file split into chunks, ``has_header`` should be true only for the first chunk.
    """
    fields = StructType.fromDDL(schema)
    exploded_records = F.posexplode(
        F.regexp_extract_all(decoded(), F.lit(_RECORD_PATTERN), 0)
    )
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), "record"), F.lit(f",({_FIELD_PATTERN})"), 1
    )
    parsed_df = (
        files_df.select("*", exploded_records.alias("_position", "record"))
        .filter((F.col("_position") > 0) | ~F.lit(has_header))
        .drop("payload", "_position")
        .withColumn("_parsed", F.transform(raw_fields, _unquote))
    )
    raw_values = {
        field.name: F.get("_parsed", position) for position, field in enumerate(fields)
    }
    typed_values = {
        field.name: _try_cast_field(raw_values[field.name], field) for field in fields
    }
    is_valid = (F.size("_parsed") == len(fields)) & typed_values[
        fields.names[0]
    ].isNotNull()
    for name in fields.names[1:]:
        is_valid &= raw_values[name].isNull() | typed_values[name].isNotNull()
    return _with_status(parsed_df, is_valid, typed_values)


def parse_documents(files_df: DataFrame) -> DataFrame:
    """Parse each file into ``status``, ``raw_text`` (byte order mark removed) and ``n_bytes``.

    The status is ``unreadable`` if the payload is null and ``not_utf8`` if it cannot be decoded.
    """
    text = _payload_as_string()
    text_without_bom = F.when(
        text.startswith("\ufeff"), F.substr(text, F.lit(2))
    ).otherwise(text)
    status = (
        F.when(text.isNull(), "unreadable")
        .when(is_utf8(), STATUS_OK)
        .otherwise("not_utf8")
    )
    return files_df.withColumns(
        {
            "status": status,
            "raw_text": F.when(is_utf8(), text_without_bom),
            "n_bytes": F.octet_length("payload").cast("bigint"),
        }
    )


def _payload_as_string() -> Column:
    return F.col("payload").cast("string")


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    is_quoted = field.startswith('"') & field.endswith('"')
    return F.when(field.isin("", '""'), None).when(is_quoted, unquoted).otherwise(field)


def _try_cast_field(raw_value: Column, field: StructField) -> Column:
    if isinstance(field.dataType, IntegralType):
        raw_value = F.when(raw_value.rlike(r"\A[+-]?[0-9]+\z"), raw_value)
    return raw_value.try_cast(field.dataType)


def _with_status(
    parsed_df: DataFrame, is_valid: Column, values: dict[str, Column]
) -> DataFrame:
    status_df = parsed_df.withColumn(
        "status", F.when(is_valid, STATUS_OK).otherwise("bad")
    )
    valid_values = {
        name: F.when(F.col("status") == STATUS_OK, value)
        for name, value in values.items()
    }
    return status_df.withColumns(valid_values).drop("_parsed")
