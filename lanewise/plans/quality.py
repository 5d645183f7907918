"""Data quality checks for source issues that would fail a refresh or silently distort a report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise import vocabulary as lab
from lanewise.functions.identifiers import composite_sample_id, is_uuid, uuid_bytes
from lanewise.functions.text import fold
from lanewise.operators import constraints, sequencing
from lanewise.operators.constraints import NOT_NULL, UNIQUE, Rule, max_lengths
from lanewise.operators.grouping import union_all
from lanewise.operators.joins import join_summary, hint_shuffle_join
from lanewise.sources.environment import Site
from lanewise.sources.namespaces import Sources
from lanewise.sources.reporting import ReportingArea
from lanewise.sources.schemas import NAMESPACE_BY_TABLE, SCHEMAS
from lanewise.sources.staging import materialize

# Report table constraints, mapped to their upstream source columns.
SOURCE_RULES = {
    "lab_samples": [
        *max_lengths(
            id_lims=10,
            id_sample_lims=255,
            lab_sample_id=255,
            sample_name=255,
            supplier_name=255,
        ),
        Rule("uuid_sample_lims", UNIQUE),
        Rule("id_sample_lims_composite", UNIQUE),
    ],
    "studies": [
        *max_lengths(
            id_study_lims=20,
            study_name=255,
            programme=255,
            faculty_sponsor=255,
            data_access_group=255,
        ),
        Rule("id_study_lims", NOT_NULL),
    ],
    "stock_resource": [
        *max_lengths(labware_human_barcode=255),
        Rule("labware_human_barcode", NOT_NULL),
    ],
}

# Foreign keys as (table, column, target). A target is a table's key, a dictionary kind or a lane.
_RUN_LANE = "run_lane"
LINKS = (
    ("lab_events", "event_type_id", lab.EVENT_TYPE),
    ("event_roles", "event_id", "lab_events"),
    ("event_roles", "subject_id", "event_subjects"),
    ("event_roles", "role_type_id", lab.ROLE_TYPE),
    ("stock_resource", "id_sample_tmp", "lab_samples"),
    ("stock_resource", "id_study_tmp", "studies"),
    ("qc_result", "id_sample_tmp", "lab_samples"),
    ("iseq_flowcell", "id_sample_tmp", "lab_samples"),
    ("iseq_flowcell", "id_study_tmp", "studies"),
    ("iseq_product_metrics", "id_iseq_flowcell_tmp", "iseq_flowcell"),
    ("iseq_product_metrics", "id_run", "iseq_run"),
    ("iseq_product_metrics", "lane_position", _RUN_LANE),
    ("iseq_run_status", "id_run", "iseq_run"),
    ("iseq_run_status", "id_run_status_dict", lab.RUN_STATUS),
)
_TARGETS = sorted({target for _, _, target in LINKS})

# Manually entered columns that reports use as grouping or join keys.
FREE_TEXT_COLUMNS = {
    "studies": ["study_name", "programme"],
    "stock_resource": ["labware_human_barcode"],
    "qc_result": ["assay"],
    "iseq_flowcell": ["cost_code", "pipeline_id_lims", "bait_name"],
}


def source_namespace_load(spark: SparkSession, site: Site) -> DataFrame:
    """Load every source table, register it as a SQL view, and count rows and nulls per column.

    Raises `SourceError` if a table or column is missing or has the wrong type, so run this job
    first in a new environment.
    """
    src = Sources(spark, site)
    src.register_views()

    def profile_table(table: str) -> DataFrame:
        column_stats = [
            F.struct(
                F.lit(NAMESPACE_BY_TABLE[table]).alias("source_namespace"),
                F.lit(table).alias("table_name"),
                F.lit(name).alias("column_name"),
                F.count("*").alias("row_count"),
                (F.count("*") - F.count(name)).alias("null_count"),
            )
            for name in src[table].columns
        ]
        return (
            src[table]
            .agg(F.array(*column_stats).alias("columns"))
            .select(F.inline("columns"))
        )

    return union_all(map(profile_table, SCHEMAS))


def report_constraint_check(spark: SparkSession, site: Site) -> DataFrame:
    """Count the source rows that would violate each report table constraint.

    Writes each violating row's id and rule to the `source_violations` quarantine table.
    """
    src = Sources(spark, site)
    src = src.replacing(
        lab_samples=src["lab_samples"].withColumn(
            "id_sample_lims_composite", composite_sample_id()
        )
    )
    violations = union_all(
        constraints.violations(src[table], src[table].columns[0], rules).select(
            F.lit(table).alias("table_name"), "*"
        )
        for table, rules in SOURCE_RULES.items()
    )
    quarantined = (
        ReportingArea(spark, site)
        .quarantine("source_violations")
        .replace(violations)
        .rows
    )

    rule_keys = ["table_name", "column_name", "rule_name"]
    checked_counts = union_all(
        src[table]
        .agg(F.lit(table).alias("table_name"), F.count("*").alias("checked_rows"))
        .select("*", F.inline(F.array(*map(Rule.label, rules))))
        for table, rules in SOURCE_RULES.items()
    )
    violation_counts = quarantined.groupBy(*rule_keys).agg(
        F.count("*").alias("violations")
    )
    return checked_counts.join(violation_counts, rule_keys, "left").fillna(
        {"violations": 0}
    )


def broken_link_audit(spark: SparkSession, site: Site) -> DataFrame:
    """Count the null and dangling foreign keys that report joins would silently drop.

    All foreign keys are checked in a single join, after pre-aggregating to a count per key value.
    """
    src = Sources(spark, site)
    foreign_keys = union_all(
        src[table].select(
            F.lit(link_id).alias("link"), *_link_key_columns(target, column)
        )
        for link_id, (table, column, target) in enumerate(LINKS)
    )
    target_keys = union_all(
        _get_distinct_target_keys(src, target) for target in _TARGETS
    )
    row_count = F.col("count")
    has_value = F.col("id").isNotNull()
    totals = (
        foreign_keys.groupBy(foreign_keys.columns)
        .count()
        .join(target_keys, ["target", "run", "id"], "left")
        .groupBy("link")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(F.when(~has_value, row_count)).alias("null_rows"),
            F.sum(F.when(has_value & F.col("exists").isNull(), row_count)).alias(
                "dangling_rows"
            ),
        )
    )
    link_labels = [
        F.struct(
            F.lit(link_id).alias("link"),
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
        )
        for link_id, (table, column, _) in enumerate(LINKS)
    ]
    all_links = spark.range(1, numPartitions=1).select(F.inline(F.array(*link_labels)))
    return all_links.join(totals, "link", "left").drop("link").fillna(0)


def uuid_reconciliation(spark: SparkSession, site: Site) -> DataFrame:
    """Match each sample and study to its event log subject by UUID and report the match status.

    `status` is `matched` or `unmatched` for a valid warehouse UUID, else `missing` or `malformed`.
    """
    src = Sources(spark, site)
    entities = union_all(
        src[table].select(
            F.lit(entity).alias("entity"),
            F.col(f"id_{entity}_tmp").alias("entity_id"),
            F.col(f"uuid_{entity}_lims").alias("text"),
        )
        for entity, table in (("sample", "lab_samples"), ("study", "studies"))
    ).withColumn("subject_uuid", uuid_bytes("text"))
    subjects = (
        src["event_subjects"]
        .groupBy("subject_uuid")
        .agg(F.min("subject_id").alias("subject_id"))
    )
    status = (
        F.when(F.col("text").isNull(), "missing")
        .when(F.col("subject_uuid").isNull(), "malformed")
        .when(F.col("subject_id").isNull(), "unmatched")
        .otherwise("matched")
    )
    return join_summary(entities, subjects, "subject_uuid", how="left").select(
        "entity",
        "entity_id",
        F.when(is_uuid("text"), F.lower("text")).alias("uuid"),
        "subject_id",
        status.alias("status"),
    )


def spelling_variants(spark: SparkSession, site: Site) -> DataFrame:
    """Find values that are equal under the source database's collation but spelled differently.

    Any tool that compares text exactly would split these groups or miss join matches.
    """
    src = Sources(spark, site)
    text_values = union_all(
        src[table].unpivot([], columns, "column_name", "text")
        for table, columns in FREE_TEXT_COLUMNS.items()
    )
    return (
        text_values.dropna()
        .groupBy("column_name", "text")
        .count()
        .groupBy("column_name", fold("text").alias("key"))
        .agg(
            F.min("text").alias("canonical"),
            F.count("*").alias("spellings"),
            F.sum("count").alias("row_count"),
            F.min_by("text", F.struct(-F.col("count"), "text")).alias("commonest"),
        )
        .where(F.col("spellings") > 1)
        .drop("key")
    )


def resent_event_groups(spark: SparkSession, site: Site) -> DataFrame:
    """Find groups of duplicate events with the same type, time and members but different ids.

    An event's members are its distinct (role, subject) pairs. These sets are unbounded, so they are
    compared by size and an order-independent 192-bit fingerprint instead of being collected.
    Duplicates share their min and max member hash, which repeated roles do not affect, so roles
    only need deduplicating for candidate events that match on those hashes.
    """
    src = Sources(spark, site)
    event_keys = ["event_type_id", "occured_at"]
    role_keys = ["role_type_id", "subject_id"]
    roles = src["event_roles"].select("event_id", *role_keys).dropna()
    min_max_hash = F.hash(F.min(F.hash(*role_keys)), F.max(F.hash(*role_keys))).alias(
        "extremes"
    )
    events = (
        src["lab_events"]
        .select("event_id", *event_keys)
        .dropna()
        .join(
            hint_shuffle_join(roles.groupBy("event_id").agg(min_max_hash)), "event_id"
        )
    )
    duplicate_keys = (
        events.groupBy(*event_keys, "extremes").count().where(F.col("count") > 1)
    )
    candidates = join_summary(
        events, duplicate_keys, *event_keys, "extremes", how="left_semi"
    ).drop("extremes")
    fingerprints = (
        materialize(roles.join(materialize(candidates), "event_id"))
        .distinct()
        .groupBy("event_id", *event_keys)
        .agg(
            F.count("*").alias("cast_size"),
            _set_fingerprint(role_keys).alias("fingerprint"),
        )
    )
    return (
        fingerprints.groupBy(*event_keys, "cast_size", "fingerprint")
        .agg(
            F.min("event_id").alias("first_event_id"),
            F.max("event_id").alias("last_event_id"),
            F.count("*").alias("copies"),
        )
        .where(F.col("copies") > 1)
        .select("first_event_id", "last_event_id", *event_keys, "copies", "cast_size")
    )


def _set_fingerprint(id_columns: Sequence[str]) -> Column:
    """Fingerprint a group of distinct rows by XORing their hashes under three different seeds."""
    return F.array(
        *(F.bit_xor(F.xxhash64(F.lit(seed), *id_columns)) for seed in range(3))
    )


def _link_key_columns(target: str, key: str) -> list[Column]:
    """Build a link's numeric join key. Lanes need the run id, as positions repeat across runs."""
    run_id = F.col("id_run") if target == _RUN_LANE else F.lit(0)
    return [
        F.lit(_TARGETS.index(target)).alias("target"),
        run_id.cast("long").alias("run"),
        F.col(key).cast("long").alias("id"),
    ]


def _get_distinct_target_keys(src: Sources, target: str) -> DataFrame:
    """Return the unique keys of `target` that a foreign key can reference."""
    if target == _RUN_LANE:
        target_df = sequencing.first_lanes(src["iseq_run"])
        key = "lane_position"
    elif target in NAMESPACE_BY_TABLE:
        target_df = src[target]
        key = src[target].columns[0]
    else:
        target_df = src["type_dictionary"].where(F.col("kind") == target)
        key = "type_id"
    return target_df.select(
        *_link_key_columns(target, key), F.lit(True).alias("exists")
    )
