"""Topic message schema, serialization and conversion to readings."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, replace, struct, to_json, when

from skyledger.functions.json_text import field_sql, is_complete_object, parse_object
from skyledger.functions.times import MAX_EPOCH_SECONDS, timestamp_ntz_from_epoch
from skyledger.operators.reshape import with_column_once

# Ordered field names and SQL types of a message's `data` object.
PAYLOAD_FIELDS = {
    "coord_lon": "double",
    "coord_lat": "double",
    "weather_id": "int",
    "weather_main": "string",
    "weather_description": "string",
    "weather_icon": "string",
    "base": "string",
    "main_temp": "double",
    "main_feels_like": "double",
    "main_temp_min": "double",
    "main_temp_max": "double",
    "main_pressure": "int",
    "main_humidity": "int",
    "main_sea_level": "int",
    "main_grnd_level": "int",
    "visibility": "int",
    "wind_speed": "double",
    "wind_deg": "int",
    "clouds_all": "int",
    "dt": "bigint",
    "sys_type": "int",
    "sys_id": "int",
    "sys_country": "string",
    "sys_sunrise": "bigint",
    "sys_sunset": "bigint",
    "timezone": "int",
    "id": "int",
    "name": "string",
    "cod": "int",
    "recorded_at": "string",
}
# Payload fields that are stored under a different column name.
COLUMN_RENAMES = {"id": "location_id", "name": "location_name"}
PAYLOAD_COLUMNS = {
    COLUMN_RENAMES.get(name, name): data_type
    for name, data_type in PAYLOAD_FIELDS.items()
}
# Payload fields that are rounded to two decimal places when stored.
ROUNDED_COLUMNS = (
    "main_temp",
    "main_feels_like",
    "main_temp_min",
    "main_temp_max",
    "wind_speed",
)
# Columns that uniquely identify a message. Deduplication keeps the reading with the lowest (partition, offset).
POSITION_COLUMNS = ("kafka_partition", "kafka_offset")


def encode(
    governorate: Column, epoch_seconds: Column, partition: Column, payload: Column
) -> Column:
    """Serialize a message to JSON. Missing payload fields are written as null."""
    iso_time = replace(
        timestamp_ntz_from_epoch(epoch_seconds).cast("string"), lit(" "), lit("T")
    )
    envelope = struct(
        governorate.alias("governorate"),
        epoch_seconds.alias("timestamp"),
        iso_time.alias("datetime"),
        partition.alias("partition"),
        payload.alias("data"),
    )
    return to_json(envelope, {"ignoreNullFields": "false"})


def decode(messages: DataFrame, fields: Collection[str] = PAYLOAD_FIELDS) -> DataFrame:
    """Parse each message's JSON into columns and add a rejection `reason`, which is null for valid messages.

    The new columns are `governorate`, `epoch_seconds`, `stated_partition` and the payload `fields`,
    with their values as sent. The parser skips fields that are not requested.
    """
    schema = {"governorate": "string", "timestamp": "bigint", "partition": "int"}
    if fields:
        schema["data"] = {name: PAYLOAD_FIELDS[name] for name in fields}

    def extract_field(path: str, data_type: str, alias: str) -> str:
        return f"{field_sql('msg_value', 'parsed', path, data_type)} AS `{alias}`"

    flattened_df = with_column_once(
        messages, "parsed", parse_object(col("msg_value"), schema)
    ).selectExpr(
        "*",
        extract_field("governorate", "string", "governorate"),
        extract_field("timestamp", "bigint", "epoch_seconds"),
        extract_field("partition", "int", "stated_partition"),
        *(
            extract_field(
                f"data.{name}", PAYLOAD_FIELDS[name], COLUMN_RENAMES.get(name, name)
            )
            for name in fields
        ),
    )
    parse_error = when(col("msg_value").rlike(r"\S"), "malformed").otherwise("empty")
    reason = (
        when(~is_complete_object("msg_value", "parsed"), parse_error)
        .when(col("governorate").isNull(), "no_governorate")
        .when(col("epoch_seconds").between(-MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS), None)
        .otherwise("no_timestamp")
    )
    return flattened_df.withColumn("reason", reason).drop("parsed")


def extract_readings(decoded_df: DataFrame) -> DataFrame:
    """Convert valid messages to rows for the store, including their `topic_position` and `appended_at`."""
    return decoded_df.filter("reason IS NULL").selectExpr(
        "governorate",
        "stated_partition AS kafka_partition",
        "timestamp_seconds(IF(reason IS NULL, epoch_seconds, NULL)) AS event_time",
        *(
            f"{_stored_value_sql(name)} AS `{name}`"
            for name in PAYLOAD_COLUMNS
            if name in decoded_df.columns
        ),
        "struct(kafka_partition, kafka_offset) AS topic_position",
        "appended_at",
    )


def extract_dead_letters(decoded_df: DataFrame) -> DataFrame:
    """Return the raw invalid messages with their rejection `reason`."""
    return decoded_df.filter("reason IS NOT NULL").selectExpr(
        *POSITION_COLUMNS, "msg_key", "msg_value", "reason", "appended_at"
    )


def _stored_value_sql(column: str) -> str:
    if column == "recorded_at":
        return "try_to_timestamp(recorded_at || 'Z', 'yyyy-MM-dd HH:mm:ssX')"
    return f"round({column}, 2)" if column in ROUNDED_COLUMNS else f"`{column}`"
