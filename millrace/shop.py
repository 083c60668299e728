"""Topic and input table definitions for the web shop.

All timestamps are UTC and stored without a time zone. ``proc_time`` is a row's recorded arrival time and is used
as processing time. ``msg_id`` is unique within its table and breaks ties between equal timestamps.
"""

from millrace.schemas import Table, Topic

ITEM_COLUMNS = "id bigint, price decimal(10,2), name string, description string, brand_id bigint, tax_status_id bigint"
RATE_COLUMNS = "state_tax decimal(3,2), country_tax decimal(3,2)"
LINE_COLUMNS = "cart_id bigint, item_id bigint"
ENRICHED_COLUMNS = f"id bigint, price decimal(10,2), name string, description string, brand_name string, {RATE_COLUMNS}"
ENVELOPE_COLUMNS = (
    "topic string, partition_no bigint, msg_offset bigint, msg_time timestamp_ntz"
)
MESSAGE_COLUMNS = f"{ENVELOPE_COLUMNS}, msg_key binary, msg_value binary"

# The columns that uniquely identify a message. A redelivered message is an exact duplicate row.
MESSAGE_ID = ("topic", "partition_no", "msg_offset")
# A message's partition, offset and timestamp within its topic.
MESSAGE_POSITION = ("partition_no", "msg_offset", "msg_time")
# The sort key for revisions of an item, brand or tax status.
REVISION_ORDER = ("proc_time", "msg_id")

ITEMS_TOPIC = Topic("items", ITEM_COLUMNS, message_key=("id",), schema_ids=(1, 2))
ITEM_ADDED_TOPIC = Topic(
    "item_added",
    LINE_COLUMNS,
    message_key=("cart_id",),
    schema_ids=(3, 4),
    partitions=6,
)
ITEM_REMOVED_TOPIC = Topic(
    "item_removed",
    LINE_COLUMNS,
    message_key=("cart_id",),
    schema_ids=(5, 6),
    partitions=6,
)
BRANDS_TOPIC = Topic(
    "brands", "id bigint, name string", message_key=("id",), schema_ids=(7, 8)
)
TAX_STATUS_TOPIC = Topic(
    "tax_status", f"id bigint, {RATE_COLUMNS}", message_key=("id",), schema_ids=(9, 10)
)
UNENRICHED_ITEMS_TOPIC = Topic(
    "unenriched_items", ITEM_COLUMNS, message_key=("id",), schema_ids=(11, 12)
)
CART_ACTIONS_TOPIC = Topic(
    "merged_cart_actions",
    f"{LINE_COLUMNS}, action string",
    message_key=("cart_id",),
    schema_ids=(13, 14),
)
ENRICHED_ITEMS_TOPIC = Topic(
    "enriched_items", ENRICHED_COLUMNS, message_key=("id",), schema_ids=(15, 16)
)

SOURCE_TOPICS = (
    ITEMS_TOPIC,
    ITEM_ADDED_TOPIC,
    ITEM_REMOVED_TOPIC,
    BRANDS_TOPIC,
    TAX_STATUS_TOPIC,
    UNENRICHED_ITEMS_TOPIC,
)
SINK_TOPICS = (CART_ACTIONS_TOPIC, ENRICHED_ITEMS_TOPIC)
TOPICS = (*SOURCE_TOPICS, *SINK_TOPICS)

PAGEVIEWS = Table(
    "pageviews",
    "url string, user_id string, browser string, ts timestamp_ntz, proc_time timestamp_ntz",
)
ITEM_ADDED = Table("item_added", f"{LINE_COLUMNS}, proc_time timestamp_ntz")
ITEM_REMOVED = Table("item_removed", f"{LINE_COLUMNS}, proc_time timestamp_ntz")
ALL_ITEMS = Table(
    "all_items", f"msg_id bigint, {ITEM_COLUMNS}, proc_time timestamp_ntz"
)
UNENRICHED_ITEMS = Table(
    "unenriched_items", f"msg_id bigint, {ITEM_COLUMNS}, proc_time timestamp_ntz"
)
BRANDS = Table("brands", f"msg_id bigint, {BRANDS_TOPIC.ddl}, proc_time timestamp_ntz")
TAX_STATUS = Table(
    "tax_status", f"msg_id bigint, {TAX_STATUS_TOPIC.ddl}, proc_time timestamp_ntz"
)
ITEM_CSV_LINES = Table(
    "item_csv_lines", "file_name string, line_no bigint, line_text string"
)
AVRO_MESSAGES = Table("avro_messages", MESSAGE_COLUMNS)
JSON_MESSAGES = Table("json_messages", MESSAGE_COLUMNS)
OFFSET_COMMITS = Table(
    "offset_commits",
    "group_name string, topic string, partition_no bigint, next_offset bigint, commit_time timestamp_ntz",
)
REGISTRY_SCHEMAS = Table(
    "registry_schemas",
    "schema_id bigint, subject string, version_no int, schema_json string",
)

# The source topic of each decoded input table.
TOPIC_OF_TABLE = {
    ALL_ITEMS: ITEMS_TOPIC,
    ITEM_ADDED: ITEM_ADDED_TOPIC,
    ITEM_REMOVED: ITEM_REMOVED_TOPIC,
    BRANDS: BRANDS_TOPIC,
    TAX_STATUS: TAX_STATUS_TOPIC,
    UNENRICHED_ITEMS: UNENRICHED_ITEMS_TOPIC,
}

INPUT_TABLES = (
    *TOPIC_OF_TABLE,
    PAGEVIEWS,
    ITEM_CSV_LINES,
    AVRO_MESSAGES,
    JSON_MESSAGES,
    OFFSET_COMMITS,
    REGISTRY_SCHEMAS,
)
