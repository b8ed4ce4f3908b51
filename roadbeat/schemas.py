"""Explicit schemas and keys. Schemas are never inferred, so a malformed file cannot change a column's type."""

CITIES = (
    "city string, time_zone string, utc_offset_s int, tz_name string, "
    "centre_lat double, centre_lng double"
)

FEED_LINES = "file_path string, line_no bigint, line_text string"

TOPIC_MESSAGES = "topic string, msg_offset bigint, arrived_at timestamp, payload string"
MESSAGE_COLUMNS = ("topic", "msg_offset", "arrived_at", "payload")

# Numeric fields remain strings until validation, so both quoted and unquoted numbers are preserved.
RAW_ALERT = "struct<type:string,subtype:string,latitude:string,longitude:string,numofthumbsup:string>"

ARCHIVED_SNAPSHOTS = (
    f"city string, archive_hour timestamp, time_stamp double, alerts array<{RAW_ALERT}>"
)
SNAPSHOT_COLUMNS = ("city", "archive_hour", "time_stamp", "alerts")

# Extra column on snapshots decoded from an archive: the raw text of a line missing its timestamp or alert list.
UNPARSED_TEXT_COLUMN = "unread_text"

OBSERVATIONS = (
    "city string, seen_at bigint, type string, subtype string, "
    "lat double, lng double, numofthumbsup int"
)

STORED_ALERTS = (
    "city string, datetime string, lat double, lng double, numofthumbsup int, "
    "subtype string, time_stamp bigint, type string, weekday string"
)

PAGE_REQUESTS = (
    "request_id bigint, requested_at timestamp, route string, city_arg string, "
    "type_arg string, date_arg string, weekday_arg string, time_arg string"
)

# The feed has no alert IDs, so historical alerts use a natural key of city, type and exact coordinates.
ALERT_KEY = ("city", "type", "lat", "lng")

# The live map key also includes the subtype, and its coordinates are 32-bit floats.
LIVE_KEY = ("city", "type", "subtype", "lat", "lng")

# Deduplication key: a broker may redeliver a message with the same topic and offset.
MESSAGE_KEY = ("topic", "msg_offset")
