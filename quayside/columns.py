"""System column names. Their shared prefix is reserved: top-level source fields that use it are dropped."""

SYSTEM_PREFIX = "_ing_"

# Prepended to list element fields that use the reserved prefix: ``_ing_id`` is stored as ``source_ing_id``.
SOURCE_PREFIX = "source"

# Keys that link a root table and its child tables.
ROW_ID = "_ing_id"
PARENT_ID = "_ing_parent_id"
ROOT_ID = "_ing_root_id"
LIST_IDX = "_ing_list_idx"

# Hash keys that later loads use to find the rows they replace.
KEY_ID = "_ing_key_id"
ROUTE_ID = "_ing_route_id"

# Partition column for a merged row and its descendants in a file destination.
KEY_RANGE = "_ing_range"

# Partition column that groups several routes into one directory in a file destination.
ROUTE_GROUP = "_ing_route_group"

# Lineage metadata for root rows.
LOAD_ID = "_ing_load_id"
RUN_ID = "_ing_run_id"
STARTED_AT = "_ing_started_at"
PAGE = "_ing_page"
POSITION = "_ing_position"
FILE_PATH = "_ing_file_path"
LINE_NO = "_ing_line_no"

# Input only: a JSON string whose fields are flattened into the record's row and its child tables.
DOCUMENT = "_ing_document"

HASH_COLUMNS = (ROW_ID, PARENT_ID, ROOT_ID, KEY_ID, ROUTE_ID)
REQUIRED_COLUMNS = (ROW_ID, PARENT_ID, ROOT_ID, LIST_IDX, LOAD_ID)
