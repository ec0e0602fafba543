"""Reports on issue deliveries: current state, change history and hierarchy."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.times import day_of, to_instant
from quayside.operators.graph import resolve_roots
from quayside.operators.keyed import join_lookup, union_all
from quayside.operators.ordered import SkewAwareWindow, along, lead_value, lag_value
from quayside.runtime import materialize
from quayside.sources import issues


def label_names() -> Column:
    """Return an array of a delivery's distinct, non-null label names."""
    return F.array_distinct(F.array_compact(F.coalesce("labels.name", F.array())))


def deduplicate_issues(deliveries: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from each issue's latest delivery, with counts of its deliveries and distinct versions."""
    return (
        issues.filter_valid_deliveries(deliveries)
        .groupBy("id", "updated_at")
        .agg(
            F.max_by(F.struct(*columns), "arrival_id").alias("row"),
            F.count("*").alias("n"),
        )
        .groupBy("id")
        .agg(
            F.max_by("row", "updated_at").alias("row"),
            F.max("updated_at").alias("updated_at"),
            F.sum("n").alias("n_deliveries"),
            F.count("*").alias("n_versions"),
        )
        .select("id", "row.*", "updated_at", "n_deliveries", "n_versions")
    )


def summarize_label_usage(deliveries: DataFrame) -> DataFrame:
    """Count current issues, open issues and reactions per repository and label. Unlabelled issues get a null label."""
    return (
        issues.latest(deliveries)
        .withColumn("label_name", F.explode_outer(label_names()))
        .groupBy("repository", "label_name")
        .agg(
            F.count("*").alias("n_issues"),
            F.count_if(F.col("state") == "open").alias("n_open"),
            F.count_distinct("author.id").alias("n_authors"),
            F.sum(F.zeroifnull("comments")).alias("comments"),
            F.sum(F.zeroifnull("reactions.`+1`")).alias("upvotes"),
            F.max("updated_at").alias("last_updated_at"),
        )
    )


def summarize_assignee_workload(deliveries: DataFrame) -> DataFrame:
    """Summarize each assignee's open issues. Labels are aggregated separately so fan-out cannot inflate the totals."""
    assignees = F.col("assignees")
    assignments = materialize(
        issues.latest(deliveries)
        .filter("state = 'open'")
        .withColumn(
            "assignee_id", F.explode(F.array_distinct(F.array_compact(assignees["id"])))
        )
        .select(
            "assignee_id",
            F.array_min(
                F.filter(assignees, lambda user: user["id"] == F.col("assignee_id"))[
                    "login"
                ]
            ).alias("login"),
            "repository",
            "comments",
            to_instant(F.col("created_at")).alias("created_at"),
            label_names().alias("names"),
        )
    )
    workload = assignments.groupBy("assignee_id").agg(
        F.min("login").alias("login"),
        F.count("*").alias("n_issues"),
        F.count_distinct("repository").alias("n_repositories"),
        F.count_if(F.array_contains("names", "bug")).alias("n_bugs"),
        F.sum(F.zeroifnull("comments")).alias("comments"),
        F.min("created_at").alias("oldest_created_at"),
    )
    labels = assignments.select("assignee_id", F.explode_outer("names").alias("name"))
    label_counts = labels.groupBy("assignee_id").agg(
        F.count_distinct("name").alias("n_label_names")
    )
    return workload.join(label_counts, "assignee_id").select(
        *workload.columns[:5], "n_label_names", *workload.columns[5:]
    )


def build_validity_periods(deliveries: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per period of unchanged issue state, title, assignee and milestone."""
    tracked_fields = F.struct(
        "state",
        "title",
        F.col("assignee.login").alias("assignee__login"),
        F.col("milestone.title").alias("milestone__title"),
    )
    versions = issues.deduplicate_versions(deliveries).select(
        "id", F.col("updated_at").alias("valid_from"), tracked_fields.alias("now")
    )
    window = SkewAwareWindow(versions, ["id"], ["valid_from"])
    period_starts = window.along(window.rows, before=lag_value(F.col("now"))).filter(
        "now IS DISTINCT FROM before"
    )
    return window.numbered(
        period_starts.drop("before"),
        "period_no",
        valid_to=lead_value(F.col("valid_from")),
    ).select(
        "id",
        "period_no",
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        "now.*",
    )


def find_label_changes(deliveries: DataFrame) -> DataFrame:
    """Return the labels added or removed in each issue version, compared with the previous version."""
    versions = issues.deduplicate_versions(deliveries).select(
        "id",
        F.col("updated_at").alias("changed_at"),
        "repository",
        label_names().alias("now"),
    )
    current = F.col("now")
    previous = F.coalesce("before", F.array())

    def tag_labels(names: Column, change_type: str) -> Column:
        return F.transform(
            names,
            lambda name: F.struct(
                name.alias("label_name"), F.lit(change_type).alias("change")
            ),
        )

    changes = F.concat(
        tag_labels(F.array_except(current, previous), "added"),
        tag_labels(F.array_except(previous, current), "removed"),
    )
    with_previous = along(versions, ["id"], ["changed_at"], before=lag_value(current))
    return with_previous.select("id", "changed_at", F.inline(changes), "repository")


def compute_weekly_backlog(
    deliveries: DataFrame, first_date: date, n_weeks: int
) -> DataFrame:
    """Compute weekly snapshots of each repository's issue counts, beginning at the start of ``first_date``.

    ``n_issues`` and ``n_open`` use all deliveries; ``n_known`` and ``n_known_open`` use only those fetched before the
    snapshot. Each issue is pre-aggregated to one row per view and week, which bounds the window partition size.
    """
    valid_deliveries = issues.filter_valid_deliveries(deliveries)

    def first_week_after(timestamp: Column) -> Column:
        return F.greatest(
            F.floor(F.datediff(day_of(timestamp), F.lit(first_date)) / 7) + 1, F.lit(0)
        ).cast("int")

    first_week_by_view = F.create_map(
        F.lit(False),
        first_week_after(F.col("updated_at")),
        F.lit(True),
        first_week_after(F.greatest("updated_at", "fetched_at")),
    )
    state = F.struct(
        *issues.RECENCY_ORDER, "repository", (F.col("state") == "open").alias("open")
    )
    by_week = Window.partitionBy("id", "known").orderBy("week")
    snapshots = (
        valid_deliveries.select(
            "id",
            state.alias("state"),
            F.explode(first_week_by_view).alias("known", "week"),
        )
        .filter(F.col("week") < n_weeks)
        .groupBy("id", "known", "week")
        .agg(F.max("state").alias("state"))
        .withColumns(
            {
                "state": F.max("state").over(by_week),
                "until": F.lead("week", 1, n_weeks).over(by_week),
            }
        )
        .selectExpr(
            "state.repository",
            "state.open",
            "known",
            "explode(sequence(week, until - 1)) AS week",
        )
    )
    date_spine = (
        valid_deliveries.select("repository")
        .distinct()
        .selectExpr("*", f"explode(sequence(0, {n_weeks - 1})) AS week")
    )
    is_known, is_open = F.col("known"), F.col("open")
    return (
        union_all([snapshots, date_spine])
        .groupBy(
            "repository",
            F.date_add(F.lit(first_date), F.col("week") * 7).alias("as_of"),
        )
        .agg(
            F.count_if(~is_known).alias("n_issues"),
            F.count_if(~is_known & is_open).alias("n_open"),
            F.count_if(is_known).alias("n_known"),
            F.count_if(is_known & is_open).alias("n_known_open"),
        )
    )


def resolve_hierarchy(deliveries: DataFrame) -> DataFrame:
    """Resolve each issue's parent (joined by URL), root and depth, flagging issues whose ancestry contains a cycle."""
    latest = materialize(
        issues.latest(deliveries).select("id", "url", "parent_issue_url")
    )
    parent_lookup = latest.groupBy(F.col("url").alias("parent_issue_url")).agg(
        F.min("id").alias("parent_id")
    )
    edges = materialize(
        join_lookup(
            latest.filter("parent_issue_url IS NOT NULL"),
            parent_lookup,
            ["parent_issue_url"],
        ).select("id", "parent_id")
    )
    roots = resolve_roots(edges.toDF("node", "parent")).withColumnRenamed("node", "id")
    return latest.join(edges.join(roots, "id"), "id", "left").selectExpr(
        "id",
        "parent_id",
        "if(parent_id IS NULL, id, root) AS root_id",
        "if(parent_id IS NULL, 0, depth) AS depth",
        "parent_id IS NOT NULL AND root IS NULL AS cyclic",
    )
