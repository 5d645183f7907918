"""Tests for source data quality checks, using cases small enough to verify by hand."""

from lanewise.plans import explanations, quality
from tests.comparison import sorted_rows
from tests.laboratory import TYPE_IDS, parse_time, make_uuid


def test_null_counts_exclude_empty_arrays_and_null_elements(spark, lab):
    for paths in (None, [], [None]):
        lab.product(None, 1, paths=paths)

    counts = sorted_rows(quality.source_namespace_load(spark, lab.save()))
    profile = {row[:3]: row[3:] for row in counts}

    assert profile["warehouse", "iseq_product_metrics", "irods_root_collections"] == (
        3,
        1,
    )
    assert profile["warehouse", "iseq_product_metrics", "id_iseq_flowcell_tmp"] == (
        3,
        3,
    )
    assert profile["events", "event_roles", "event_id"] == (0, 0)
    assert len({table for _, table, _ in profile}) == 12


def test_constraint_violations_are_counted_by_row(spark, lab):
    lab.add("lab_samples", 1, "A_B", "C", "same")
    lab.add("lab_samples", 2, "a", "b_c", "SAME ")
    lab.add("lab_samples", 3, "é" * 10, "1", None)
    lab.add("lab_samples", 4, "x" * 10 + " ", "1", None)
    lab.add("studies", 1, None)

    check_results = sorted_rows(quality.report_constraint_check(spark, lab.save()))

    assert len(check_results) == 15
    assert [row for row in check_results if row[-1]] == [
        ("lab_samples", "id_lims", "max_length", 4, 1),
        ("lab_samples", "id_sample_lims_composite", "unique", 4, 2),
        ("lab_samples", "uuid_sample_lims", "unique", 4, 2),
        ("studies", "id_study_lims", "not_null", 1, 1),
    ]


def test_null_and_orphaned_foreign_keys_are_counted_separately(spark, lab):
    event = lab.event("order_made", None, sample=[lab.subject(), 99, 99])
    lab.add("event_roles", event, None, TYPE_IDS["order_made"])
    lab.add("iseq_product_metrics", "p", None, lab.run(), 2)

    audit = sorted_rows(quality.broken_link_audit(spark, lab.save()))

    assert len(audit) == 14
    assert [row for row in audit if any(row[-2:])] == [
        ("event_roles", "role_type_id", 4, 0, 1),
        ("event_roles", "subject_id", 4, 1, 2),
        ("iseq_product_metrics", "id_iseq_flowcell_tmp", 1, 1, 0),
        ("iseq_product_metrics", "lane_position", 1, 0, 1),
    ]


def test_uuid_reconciliation_reports_match_or_failure_reason(spark, lab):
    subject = lab.subject()
    known_uuid = str(make_uuid(subject))
    unknown_uuid = str(make_uuid(99))
    for sample, raw_uuid in enumerate(
        [known_uuid.upper(), unknown_uuid, known_uuid + " ", None]
    ):
        lab.add("lab_samples", sample, "LIMS", str(sample), raw_uuid)
    lab.add("studies", 7, None, known_uuid)

    assert sorted_rows(quality.uuid_reconciliation(spark, lab.save())) == [
        ("sample", 0, known_uuid, subject, "matched"),
        ("sample", 1, unknown_uuid, None, "unmatched"),
        ("sample", 2, None, None, "malformed"),
        ("sample", 3, None, None, "missing"),
        ("study", 7, known_uuid, subject, "matched"),
    ]


def test_spelling_variants_report_minimum_and_most_frequent_values(spark, lab):
    for plate in ["Straße", *["strasse", "strasse ", "x"] * 2, " strasse", None]:
        lab.stock(1, 1, plate)

    variants_df = quality.spelling_variants(spark, lab.save())

    assert sorted_rows(variants_df) == [
        ("labware_human_barcode", "Straße", 3, 5, "strasse")
    ]


def test_duplicate_events_match_on_type_timestamp_and_roles(spark, lab):
    first = lab.event("order_made", "2025-01-01", sample=[1, 2], project=3)
    last = lab.event(
        "order_made", "2025-01-01", [("k", "v")], project=3, sample=[2, 1, 1, None]
    )
    lab.event("order_made", "2025-01-01", sample=[1, 2, 3])
    lab.event("order_made", "2025-01-02", sample=[1, 2], project=3)
    for _ in range(2):
        lab.event("order_made", "2025-01-01")
        lab.event("order_made", None, sample=1)

    duplicates_df = quality.resent_event_groups(spark, lab.save())

    assert sorted_rows(duplicates_df) == [
        (first, last, TYPE_IDS["order_made"], parse_time("2025-01-01"), 2, 3)
    ]


def test_detects_composite_id_collisions(spark, lab):
    for row in [(1, "A_B", "C"), (2, "a", "b_c"), (3, "A", "BC")]:
        lab.add("lab_samples", *row)

    collisions_df = explanations.composite_id_collisions(spark, lab.save())

    assert sorted_rows(collisions_df) == [
        (1, "A_B", "C", "A_B_C", 1, 2),
        (2, "a", "b_c", "a_b_c", 1, 2),
    ]


def test_order_is_ambiguous_only_with_multiple_distinct_projects_or_types(spark, lab):
    def add_order(day, types, projects):
        return lab.event(
            "order_made", day, [("library_type", t) for t in types], project=projects
        )

    multi_project_order = add_order("2025-01-01", [], [1, 2])
    multi_type_order = add_order("2025-01-02", ["b", "a", "A"], [])
    add_order("2025-01-03", ["a", "A ", None], [1, 1, None])
    add_order("2023-01-01", ["a", "b"], [1, 2])

    assert sorted_rows(explanations.ambiguous_orders(spark, lab.save())) == [
        (multi_project_order, parse_time("2025-01-01"), 2, None),
        (multi_type_order, parse_time("2025-01-02"), 0, "A; b"),
    ]
