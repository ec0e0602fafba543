"""Reports on schema evolution in schemaless records and on drift from a stored schema.

``rows`` is the output of ``explode_documents``, with each source record's ``record_id``, ``load_id`` and ``fetched_at``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.names import MAX_NAME_LENGTH, normal_name_of, short_name_of
from quayside.functions.times import truncate_to_month
from quayside.operators.contracts import Contract, find_schema_drift
from quayside.operators.documents import explode_labels, parse_labels
from quayside.operators.keyed import join_lookup, union_all
from quayside.operators.profiling import COLUMN_KEY, infer_column_types, count_cells
from quayside.operators.schema import Schema, check_schema_size
from quayside.runtime import materialize

# Matches every JSON string, and captures it if a colon follows.
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_KEY_OR_VALUE_PATTERN = rf"({_JSON_STRING_PATTERN})\s*+:|{_JSON_STRING_PATTERN}"


def find_key_spellings(documents_by_source: Mapping[str, DataFrame]) -> DataFrame:
    """List every object key, at any depth, in each source's valid JSON ``text``, with its normalized name.

    ``n_spellings`` above 1 means that different keys could collide on the same column name.
    """
    json_texts = union_all(
        df.select(F.lit(source_name).alias("source_name"), "text")
        for source_name, df in documents_by_source.items()
    )
    key_counts = materialize(
        json_texts.select(
            "source_name",
            F.explode(F.regexp_extract_all("text", F.lit(_KEY_OR_VALUE_PATTERN))).alias(
                "literal"
            ),
        )
        .filter("literal <> ''")
        .groupBy("source_name", "literal")
        .count()
        .groupBy("source_name", F.parse_json("literal").cast("string").alias("raw_key"))
        .agg(F.sum("count").alias("n_uses"))
        .select(
            "source_name",
            "raw_key",
            normal_name_of(F.col("raw_key")).alias("normal_name"),
            "n_uses",
        )
    )
    join_key = ["source_name", "normal_name"]
    return join_lookup(
        key_counts,
        key_counts.groupBy(*join_key).agg(F.count("*").alias("n_spellings")),
        join_key,
    )


def map_database_column_names(rows: DataFrame) -> DataFrame:
    """Return each column's cell count and database column name. The query fails if names collide within a table."""
    name = F.col("column_name")
    short_name = F.col("short_name")
    first_column_name = F.min(name).over(Window.partitionBy("table_name", short_name))
    collision_message = F.format_string(
        "in table %s, the columns %s and %s get one name", "table_name", "other", name
    )
    return (
        count_cells(rows)
        .filter(name.isNotNull())
        .groupBy(*COLUMN_KEY)
        .agg(F.sum("n_cells").alias("n_cells"))
        .withColumns(
            {
                "shortened": F.length(name) > MAX_NAME_LENGTH,
                "short_name": short_name_of(name),
            }
        )
        .withColumn("other", first_column_name)
        .filter(F.assert_true(F.col("other") == name, collision_message).isNull())
        .drop("other")
    )


def find_late_typed_columns(first_load: DataFrame, second_load: DataFrame) -> DataFrame:
    """Return the columns that were all null in the first load, with their value count and type in the second."""
    order_by = F.col("record_id")
    untyped_columns = (
        infer_column_types(first_load, order_by)
        .filter("data_type IS NULL")
        .selectExpr(*COLUMN_KEY, "n_null AS n_null_first")
    )
    second_load_types = infer_column_types(second_load, order_by).selectExpr(
        *COLUMN_KEY,
        "n_bool + n_bigint + n_double + n_timestamp + n_text AS n_values_second",
        "data_type",
    )
    return untyped_columns.join(second_load_types, list(COLUMN_KEY), "left").fillna(
        0, "n_values_second"
    )


def find_violations_by_load(rows: DataFrame, schema: Schema) -> DataFrame:
    """Return each load's violations of a contract that freezes the entire schema."""
    return (
        find_schema_drift(parse_labels(explode_labels(rows)), schema)
        .groupBy("load_id", *COLUMN_KEY, "value_type", "rule")
        .agg(
            F.count("*").alias("n_cells"),
            F.count_distinct("record_id").alias("n_records"),
            F.min("record_id").alias("first_record_id"),
        )
    )


def evaluate_contracts(drift: DataFrame, **contracts: Contract) -> DataFrame:
    """Count new tables, new columns and type changes per load with drift, and flag which contracts accept it."""
    rule = F.col("rule")
    return (
        drift.select(
            "load_id",
            "rule",
            "table_name",
            F.when(rule != "tables", F.col("column_name")),
        )
        .distinct()
        .groupBy("load_id")
        .agg(
            F.count_if(rule == "tables").alias("n_new_tables"),
            F.count_if(rule == "columns").alias("n_new_columns"),
            F.count_if(rule == "data_type").alias("n_type_changes"),
            *(
                (F.count_if(contract.forbids(rule)) == 0).alias(name)
                for name, contract in contracts.items()
            ),
        )
    )


def build_schema_versions(rows: DataFrame, records: DataFrame) -> DataFrame:
    """Build a numbered, hashed schema version, with all its ``entries``, for each load that adds a column or type.

    The unpartitioned window is safe: it has one row per version, and the number of versions is bounded by the
    number of entries, which is checked against the schema size limit.
    """
    entries = materialize(
        count_cells(rows, load_id=F.min("load_id"))
        .filter("value_type IS NOT NULL")
        .groupBy(*COLUMN_KEY, "value_type")
        .agg(F.min("load_id").alias("load_id"))
        .select(
            "load_id",
            F.format_string("%s.%s:%s", *COLUMN_KEY, "value_type").alias("entry"),
        )
    )
    check_schema_size(entries.count())
    load_times = records.groupBy("load_id").agg(
        F.min("fetched_at").alias("inserted_at")
    )
    version_number = F.row_number().over(Window.orderBy("load_id")).cast("bigint")
    versions = materialize(
        load_times.join(entries, "load_id", "left_semi").withColumn(
            "version", version_number
        )
    )
    effective_versions = F.explode(F.sequence("version", F.lit(versions.count())))
    snapshots = materialize(
        entries.join(versions, "load_id")
        .select(
            "entry",
            F.col("version").alias("since"),
            effective_versions.alias("version"),
        )
        .groupBy("version")
        .agg(
            F.sort_array(F.collect_list("entry")).alias("entries"),
            F.sort_array(
                F.collect_list(
                    F.when(F.col("since") == F.col("version"), F.col("entry"))
                )
            ).alias("new"),
        )
        .withColumn("version_hash", F.sha2(F.array_join("entries", ","), 256))
    )
    previous_hashes = snapshots.selectExpr(
        "version + 1 AS version", "version_hash AS previous_hash"
    )
    return (
        versions.join(snapshots, "version")
        .join(previous_hashes, "version", "left")
        .select(
            "version",
            "load_id",
            "inserted_at",
            F.array_join("new", ",").alias("added"),
            F.size("new").cast("bigint").alias("n_added"),
            F.size("entries").cast("bigint").alias("n_entries"),
            "version_hash",
            "previous_hash",
            "entries",
        )
    )


def compute_fill_rates(rows: DataFrame) -> DataFrame:
    """Compute the monthly non-null rate of each root table column and flag sharp changes.

    Rows with a null column name hold the total record counts. Each column is aggregated into one row with a
    month-to-count map, so months with no values can be filled in without a join.
    """
    non_null_columns = F.array_distinct(
        F.regexp_extract_all("shape", F.lit(r"(?:^|,)(\w*):\w"))
    )
    counts = materialize(
        rows.filter("parent_table IS NULL")
        .withColumn("month", truncate_to_month(F.col("fetched_at")))
        .withColumn(
            "column_name", F.explode(F.concat(non_null_columns, F.array(F.lit(None))))
        )
        .groupBy("month", "column_name")
        .count()
    )
    monthly_counts = F.collect_list(F.struct("month", "count"))
    monthly_totals = (
        counts.filter("column_name IS NULL").agg(F.sort_array(monthly_counts)).scalar()
    )
    n_filled = F.zeroifnull(F.col("filled")[F.col("now.month")])
    n_records = F.col("now.count")
    prev_n_filled = F.zeroifnull(F.col("filled")[F.col("before.month")])
    prev_n_records = F.col("before.count")
    change = (
        F.when(prev_n_records.isNull(), None)
        .when((prev_n_filled == 0) & (n_filled > 0), "appeared")
        .when((prev_n_filled > 0) & (n_filled == 0), "vanished")
        .when(
            (2 * n_filled).cast("decimal(19)") * prev_n_records
            < prev_n_filled.cast("decimal(19)") * n_records,
            "dropped",
        )
    )
    return (
        counts.filter("column_name IS NOT NULL")
        .groupBy("column_name")
        .agg(F.map_from_entries(monthly_counts).alias("filled"))
        .withColumn("months", monthly_totals)
        .select("*", F.posexplode("months").alias("place", "now"))
        .withColumn("before", F.get("months", F.col("place") - 1))
        .select(
            "now.month",
            "column_name",
            n_records.alias("n_records"),
            n_filled.alias("n_filled"),
            (n_filled / n_records).alias("fill_rate"),
            (prev_n_filled / prev_n_records).alias("previous_rate"),
            change.alias("change"),
        )
    )
