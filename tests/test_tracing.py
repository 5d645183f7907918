"""Tests for tracing across transfers, lanes and plates, using hand-verifiable cases."""

from pathlib import Path

import pytest

from lanewise.plans import tracing
from tests.comparison import sorted_rows


def add_negative_control(lab, study, lane, forward_yield):
    sample = lab.sample(f"control in {lane}", supplier_name="NEGATIVE CONTROL")
    lab.product(lab.loading(sample, study, lane), None, forward_yield)
    return sample


def test_ancestry_uses_shortest_path_and_skips_unreachable_cycles(spark, lab):
    transfers = [
        ([1, 2], [3]),
        ([3], [4, 3]),
        ([4], [3, 5]),
        ([1], [5]),
        ([8], [9]),
        ([9], [8]),
    ]
    for sources, targets in [*transfers, ([7], [7])]:
        lab.event(
            "labware.transferred", None, source_labware=sources, target_labware=targets
        )

    assert sorted_rows(tracing.labware_ancestry(spark, lab.save())) == [
        (1, 3, 1, False),
        (1, 4, 2, False),
        (1, 5, 1, True),
        (2, 3, 1, False),
        (2, 4, 2, False),
        (2, 5, 3, True),
    ]


def test_pooling_components_ignore_controls_and_null_lanes(spark, lab):
    study = lab.study("A")
    control_study = lab.study("Illumina Controls")
    for sample, lane in [
        (13, "a"),
        (12, "A "),
        (12, "b"),
        (11, "b"),
        (14, "c"),
        (14, None),
    ]:
        lab.loading(sample, study, lane)
        lab.loading(10, control_study, lane)
    lab.loading(11, study, None)

    components_df = tracing.pooling_components(spark, lab.save())

    assert sorted_rows(components_df) == [
        (11, 11, 3),
        (12, 11, 3),
        (13, 11, 3),
        (14, 14, 1),
    ]


def test_contamination_uses_nearest_source_and_breaks_ties_by_lowest_id(spark, lab):
    study = lab.study("A")
    lower_id, higher_id = (
        add_negative_control(lab, study, lane, 10_000_001) for lane in "ab"
    )
    add_negative_control(lab, study, "z", 10_000_000)
    for sample, lanes in {101: "ab", 102: "bc", 103: "c", 104: "z"}.items():
        for lane in lanes:
            lab.loading(sample, study, lane)

    result_df = tracing.contamination_reach(spark, lab.save())

    exposed_rows = [(101, 1, lower_id), (102, 1, higher_id), (103, 2, higher_id)]
    assert sorted_rows(result_df) == [
        (lower_id, 0, lower_id),
        (higher_id, 0, higher_id),
        *exposed_rows,
    ]


@pytest.mark.parametrize("is_loop", [False, True])
def test_long_chain_traversal_limits_writes_and_cleans_up_intermediate_results(
    spark, lab, monkeypatch, written_plans, is_loop
):
    monkeypatch.setattr(
        "lanewise.session.shared_folder", lambda spark: f"{lab.folder}/shared"
    )
    study = lab.study("A")
    source = add_negative_control(lab, study, "L0", 10**8)
    for i in range(40):
        lab.loading(100 + i, study, f"L{i}")
        lab.loading(100 + i, study, f"L{(i + 1) % 40 if is_loop else i + 1}")

    result_df = tracing.contamination_reach(spark, lab.save())

    hops = [min(i + 1, 40 - i) if is_loop else i + 1 for i in range(40)]
    assert sorted_rows(result_df) == [
        (source, 0, source),
        *((100 + n, hops[n], source) for n in range(40)),
    ]
    assert len(written_plans) <= 13
    assert len(list(Path(lab.folder).glob("shared/*/*"))) == 1


def test_plate_family_counts_shared_sample_once(spark, lab):
    plates_by_sample = {1: ["c", "b"], 2: ["B ", "a", "a"], 3: ["d"], None: ["d", "a"]}
    for sample, plates in plates_by_sample.items():
        for plate in plates:
            lab.stock(sample, None, plate)

    families_df = tracing.plate_families(spark, lab.save())

    family_rows = [(plate, "B ", 3, 2) for plate in ("B ", "a", "c")]
    assert sorted_rows(families_df) == [*family_rows, ("d", "d", 1, 1)]
