"""Generate synthetic laboratory data that is as dirty as the schemas allow.

Values are drawn from small sets to produce colliding spellings, tied or boundary timestamps, and
duplicate, orphaned or null keys. Each kind of key is skewed towards one hot value.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path

from lanewise import vocabulary as names
from tests.laboratory import TYPE_IDS, TYPE_NAMES, Laboratory, parse_time, make_uuid

SAMPLE_IDS = range(100, 220)
STUDY_IDS = range(300, 316)
LABWARE_IDS = range(400, 460)
PROJECT_IDS = range(500, 505)
RUN_IDS = range(600, 630)
FLOWCELL_IDS = range(1000, 1260)
EVENT_IDS = range(2000, 2900)

# Cutoffs, as-of times, a deadline before the last as-of time, and a time in a daylight saving gap.
_BOUNDARY_TIMES = [
    parse_time(text)
    for text in (
        "2023-12-21 12:00",
        "2024-01-21 12:00",
        "2024-01-22 00:00",
        "2025-03-09 02:30",
        "2025-07-01 00:00",
        "2025-12-21 12:00",
        "2026-01-07 12:00",
        "2026-01-21 12:00",
    )
]
_OFFSETS = [
    timedelta(hours=hours) for hours in (0, 0, 4, 8, 24, 7 * 24, 14 * 24, -30 * 24)
]
_JITTER_OFFSETS = [timedelta(microseconds=micros) for micros in (0, 0, 1, -1)]

_REAGENT = "<ConsumableInfo><Type>Reagent</Type><Name>{}</Name></ConsumableInfo>"

# Synthetic run XML documents; the last five are deliberately malformed.
_DOCUMENTS = [
    f"<Run><SbsCycleKit>300</SbsCycleKit>{_REAGENT.format('10B Kit 300c')}</Run>",
    f"<Run><Kits>{_REAGENT.format('10b kit 300C')}{_REAGENT.format('A &amp; B')}</Kits></Run>",
    f"<Run><RecipeVersion>r_customprimer_1</RecipeVersion>{_REAGENT.format('Solo') * 2}</Run>",
    "<Run><SbsCycleKit>1</SbsCycleKit><SbsCycleKit>2</SbsCycleKit></Run>",
    "<Run><RecipeVersion>r_CustomPrimer_1</RecipeVersion></Run>",
    "",
    "upload failed",
    "<Run><SbsCycleKit>300</SbsCycleKit>",
    "<Run><SbsCycleKit>300</Kit></Run>",
    "<Run></Run> and more",
]


class _RandomValueGenerator(random.Random):
    def or_null(self, value: object) -> object:
        return None if self.random() < 0.06 else value

    def pick(self, values: Sequence) -> object:
        return self.or_null(self.choice(values))

    def link(self, ids: Sequence[int], hot_key_rate: float = 0.2) -> object:
        draw = self.random()
        return (
            9999
            if draw < 0.03
            else ids[0] if draw < 0.03 + hot_key_rate else self.pick(ids)
        )

    def type_id(self, category: str) -> object:
        """Return a type ID from `category`, or occasionally null or an ID from any category."""
        use_category = self.random() < 0.95
        return self.pick(
            [
                TYPE_IDS[name]
                for name in (TYPE_NAMES[category] if use_category else TYPE_IDS)
            ]
        )

    def spelling(self, *texts: str) -> object:
        text = self.choice(texts)
        variants = [text.upper(), text.lower(), text + " ", text.replace("e", "é")]
        return self.pick([text, text, *variants])

    def uuid(self, subject_id: int) -> object:
        text = str(make_uuid(subject_id))
        return self.pick(
            [text] * 12
            + [text.upper(), str(make_uuid(subject_id - 1)), text + "\n", "?"]
        )

    def near(self, base_time: datetime | None) -> object:
        base_time = base_time or self.choice(_BOUNDARY_TIMES)
        return self.or_null(
            base_time + self.choice(_OFFSETS) + self.choice(_JITTER_OFFSETS)
        )

    def some(self, factory, max_length: int) -> object:
        return self.or_null(
            [self.or_null(factory()) for _ in range(self.randint(0, max_length))]
        )

    def barcode(self) -> object:
        return self.spelling(
            f"Plate{self.choice([0, self.randrange(40), self.randrange(40)])}"
        )

    def library(self) -> object:
        return self.spelling("Genome", "Exome", 'Low, "fast"', "")


def generate_messy_laboratory(folder: Path, seed: int) -> Laboratory:
    """Generate a dirty laboratory dataset that is deterministic for a given seed."""
    lab = Laboratory(folder)
    rng = _RandomValueGenerator(seed)
    _add_warehouse(lab, rng)
    _add_sequencing(lab, rng)
    _add_event_log(lab, rng)
    for rows in lab.rows.values():
        rng.shuffle(rows)
    _add_child_tables(lab, rng)
    return lab


def _add_child_tables(lab: Laboratory, rng: _RandomValueGenerator) -> None:
    """Explode nested values into child tables, dropping, duplicating or orphaning some rows."""
    for child_table, parent_table, key, column in (
        ("event_metadata_rows", "lab_events", "event_id", "event_metadata"),
        ("iseq_run_lane_metrics", "iseq_run", "id_run", "lanes"),
        (
            "seq_product_irods_locations",
            "iseq_product_metrics",
            "id_iseq_product",
            "irods_root_collections",
        ),
    ):
        entries = [
            (row[key], entry)
            for row in lab.rows[parent_table]
            for entry in row[column] or []
        ]
        for row_id, (parent_id, entry) in enumerate(
            rng.choices(entries, k=len(entries))
        ):
            parent_id = rng.pick([parent_id] * 20 + [parent_id * 9])
            lab.add(
                child_table,
                row_id,
                parent_id,
                *(entry if isinstance(entry, tuple) else [entry]),
            )
        rng.shuffle(lab.rows[child_table])
    for run_id in (*RUN_IDS[3:], 9999):
        lab.add("iseq_run_info", run_id, rng.pick(_DOCUMENTS))


def _add_warehouse(lab: Laboratory, rng: _RandomValueGenerator) -> None:
    for study_id in STUDY_IDS:
        study_names = (
            names.CONTROL_STUDIES
            if study_id % 5 == 1
            else ["Reef", "Fen\nB", "e" * 255]
        )
        lab.add(
            "studies",
            study_id,
            rng.spelling(f"Code{study_id // 2}"),
            rng.uuid(study_id),
            rng.spelling(*study_names),
            rng.spelling("Coastal Microbes", "Crop Resilience", "Other"),
            rng.spelling("Sponsor One", "Sponsor Three"),
            rng.spelling("open", ""),
        )
    for sample_id in SAMPLE_IDS:
        # All three (system, prefix) pairs produce the same composite ID.
        number = sample_id // 3 if sample_id < 130 else sample_id
        system, prefix = [("A_B", ""), ("A", "B_"), ("a", "b_")][sample_id % 3]
        local_id = f"{prefix}{number}"
        supplier = rng.spelling(names.NEGATIVE_CONTROL, "Field", "Freezer")
        lab.add(
            "lab_samples",
            sample_id,
            system,
            local_id,
            rng.uuid(sample_id),
            f"S{sample_id}",
            supplier,
        )
    for stock_id in range(220):
        sample_id = rng.link(SAMPLE_IDS, 0.03)
        study_id = rng.link(STUDY_IDS)
        lab.add("stock_resource", stock_id, sample_id, study_id, rng.barcode())
    for result_id in range(260):
        assay = rng.spelling(names.DILUTION_ASSAY, names.DILUTION_ASSAY, "Volume")
        value = rng.pick(
            [3.0, 8.0, 20.0, 8000.0, 0.0, -1.0, float("nan"), float("inf")]
        )
        lab.add(
            "qc_result",
            result_id,
            rng.link(SAMPLE_IDS),
            assay,
            value,
            None,
            rng.near(None),
        )


def _add_sequencing(lab: Laboratory, rng: _RandomValueGenerator) -> None:
    def generate_lane() -> tuple:
        model = rng.spelling("NovaSeq", "NovaSeq", "MiSeq", "NovaSeqX")
        return (
            rng.pick([1, 2]),
            model,
            rng.pick(["F", "F-1", "F-2-x"]),
            rng.pick([1, 1, 0, 2]),
        )

    for run_id in RUN_IDS:
        lanes = [(1, "MiSeq", "F", 1), (2, "miseq", "F-1", 0), generate_lane()]
        lab.add(
            "iseq_run",
            run_id,
            rng.spelling("1", "2", "3"),
            rng.spelling("NovaSeqXp", "NovaSeqStandard", "XP"),
            rng.spelling("S4", "Sp"),
            rng.pick([75, 151, 0]),
            rng.pick([75, 151]),
            rng.pick(_DOCUMENTS),
            lanes if run_id == RUN_IDS[0] else rng.some(generate_lane, 5),
        )
    lab.add(
        "iseq_run_status", RUN_IDS[0], TYPE_IDS["qc complete"], parse_time("2025-01-01")
    )
    for _ in range(300):
        lab.add(
            "iseq_run_status",
            rng.link(RUN_IDS),
            rng.type_id("run_status"),
            rng.near(None),
        )
    for flowcell_id in FLOWCELL_IDS:
        lab.add(
            "iseq_flowcell",
            flowcell_id,
            rng.link(SAMPLE_IDS, 0.1),
            rng.link(STUDY_IDS),
            rng.spelling("Batch"),
            rng.spelling(
                f"Lane{rng.choice([0, rng.randrange(90), rng.randrange(90)])}"
            ),
            rng.spelling("Code", ""),
            rng.library(),
            rng.spelling("Panel; 1", "Panel 2"),
        )
    for product_index in range(700):
        lab.add(
            "iseq_product_metrics",
            f"p{product_index}",
            rng.link(FLOWCELL_IDS, 0.05),
            rng.link(RUN_IDS, 0.33),
            rng.pick([1, 2]),
            rng.pick([0, -5, 7, 1001, 10_000_000, 3_000_000_001]),
            rng.pick([0, -5, 12]),
            rng.some(lambda: rng.spelling("/store/a", "/store/b", ""), 3),
        )


def _add_event_log(lab: Laboratory, rng: _RandomValueGenerator) -> None:
    def generate_metadata_entry() -> tuple:
        if rng.random() < 0.5:
            return rng.spelling("library_type"), rng.library()
        return rng.spelling("result"), rng.spelling("passed", "failed", "undecided")

    for subject_id in (
        *SAMPLE_IDS[:-5],
        *STUDY_IDS[:-1],
        *LABWARE_IDS[:-2],
        *PROJECT_IDS[1:],
    ):
        name = (
            rng.barcode()
            if subject_id in LABWARE_IDS
            else rng.spelling("Project", "Venture")
        )
        lab.add("event_subjects", subject_id, make_uuid(subject_id).bytes, name)

    role_specs = {
        "sample": (SAMPLE_IDS, 4),
        "labware": (LABWARE_IDS, 2),
        "study": (STUDY_IDS, 1),
    }
    role_specs["project"] = (PROJECT_IDS, 2)
    for event_id in EVENT_IDS:
        is_duplicate = event_id > EVENT_IDS[0] and rng.random() < 0.05
        if not is_duplicate:
            type_id = rng.type_id("event_type")
            event_time = rng.near(None)
            subject_roles = [
                (rng.link(subject_ids, 0.1), rng.or_null(TYPE_IDS[role]))
                for role, (subject_ids, max_count) in role_specs.items()
                for _ in range(rng.randint(0, max_count))
            ]
            adjacent_ids = LABWARE_IDS[rng.randrange(len(LABWARE_IDS)) :][:4]
            subject_roles += [
                (
                    rng.pick(adjacent_ids),
                    TYPE_IDS[rng.choice(["source_labware", "target_labware"])],
                )
                for _ in range(rng.randint(1, 4))
            ]
        created_at = rng.near(event_time)
        lab.add(
            "lab_events",
            event_id,
            type_id,
            event_time,
            created_at,
            rng.some(generate_metadata_entry, 4),
        )
        for subject_id, role in subject_roles + subject_roles[: rng.randint(0, 1)]:
            role_event_id = (
                event_id if rng.random() < 0.98 else rng.choice([None, 9999])
            )
            lab.add(
                "event_roles", role_event_id, subject_id, role, rng.near(created_at)
            )
