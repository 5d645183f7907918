"""Test data builder for the laboratory source tables. All data is synthetic."""

from __future__ import annotations

import uuid
from datetime import datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from lanewise import Environment
from lanewise import vocabulary as names

_ID = pa.int64()
_INT = pa.int32()
_TEXT = pa.string()
_TIME = pa.timestamp("us")


def _text_columns(*columns: str) -> dict[str, pa.DataType]:
    return dict.fromkeys(columns, _TEXT)


_LANE = {
    "lane_position": _INT,
    **_text_columns("instrument_model", "flowcell_barcode"),
    "qc_seq": _INT,
}

COLUMNS = {
    "type_dictionary": {"type_id": _ID, **_text_columns("kind", "type_name")},
    "lab_events": {
        "event_id": _ID,
        "event_type_id": _ID,
        "occured_at": _TIME,
        "created_at": _TIME,
        "event_metadata": pa.list_(pa.struct(_text_columns("meta_key", "meta_value"))),
    },
    "event_roles": {
        "event_id": _ID,
        "subject_id": _ID,
        "role_type_id": _ID,
        "created_at": _TIME,
    },
    "event_subjects": {
        "subject_id": _ID,
        "subject_uuid": pa.binary(),
        "friendly_name": _TEXT,
    },
    "studies": {
        "id_study_tmp": _ID,
        **_text_columns("id_study_lims", "uuid_study_lims", "study_name", "programme"),
        **_text_columns("faculty_sponsor", "data_access_group"),
    },
    "lab_samples": {
        "id_sample_tmp": _ID,
        **_text_columns("id_lims", "id_sample_lims", "uuid_sample_lims"),
        **_text_columns("lab_sample_id", "supplier_name", "sample_name"),
    },
    "stock_resource": {
        "id_stock_resource_tmp": _ID,
        "id_sample_tmp": _ID,
        "id_study_tmp": _ID,
        "labware_human_barcode": _TEXT,
    },
    "qc_result": {
        "id_qc_result_tmp": _ID,
        "id_sample_tmp": _ID,
        "assay": _TEXT,
        "qc_value": pa.float64(),
        "units": _TEXT,
        "recorded_at": _TIME,
    },
    "iseq_flowcell": {
        "id_iseq_flowcell_tmp": _ID,
        "id_sample_tmp": _ID,
        "id_study_tmp": _ID,
        **_text_columns("id_flowcell_lims", "entity_id_lims", "cost_code"),
        **_text_columns("pipeline_id_lims", "bait_name"),
    },
    "iseq_product_metrics": {
        "id_iseq_product": _TEXT,
        "id_iseq_flowcell_tmp": _ID,
        "id_run": _ID,
        "lane_position": _INT,
        "q20_yield_kb_forward_read": _ID,
        "q20_yield_kb_reverse_read": _ID,
        "irods_root_collections": pa.list_(_TEXT),
    },
    "iseq_run": {
        "id_run": _ID,
        **_text_columns(
            "rp__sbs_consumable_version", "rp__workflow_type", "rp__flow_cell_mode"
        ),
        "rp__read1_number_of_cycles": _INT,
        "rp__read2_number_of_cycles": _INT,
        "run_parameters_xml": _TEXT,
        "lanes": pa.list_(pa.struct(_LANE)),
    },
    "iseq_run_status": {"id_run": _ID, "id_run_status_dict": _ID, "status_date": _TIME},
    "event_metadata_rows": {
        "metadata_id": _ID,
        "event_id": _ID,
        **_text_columns("meta_key", "meta_value"),
    },
    "iseq_run_lane_metrics": {"id_lane_metrics_tmp": _ID, "id_run": _ID, **_LANE},
    "iseq_run_info": {"id_run": _ID, "run_parameters_xml": _TEXT},
    "seq_product_irods_locations": {
        "id_location_tmp": _ID,
        **_text_columns("id_iseq_product", "irods_root_collection"),
    },
}

TYPE_NAMES = {
    "event_type": [*names.STAGES, names.MANIFEST_CREATED, names.LABWARE_TRANSFERRED],
    "role_type": [
        "sample",
        "labware",
        "study",
        "project",
        "source_labware",
        "target_labware",
    ],
    "run_status": ["run pending", "run complete", "qc complete"],
}
TYPE_IDS = {
    name: type_id
    for type_id, name in enumerate(
        (name for kind in TYPE_NAMES.values() for name in kind), 1
    )
}


def parse_time(text: str | None) -> datetime | None:
    """Parse an ISO 8601 timestamp, passing None through."""
    return text and datetime.fromisoformat(text)


def make_uuid(subject_id: int) -> uuid.UUID:
    """Return a subject's deterministic UUID, shared by the sample or study with the same ID."""
    return uuid.uuid5(uuid.NAMESPACE_OID, str(subject_id))


class Laboratory:
    """Source table builder with helpers for common rows. Samples and studies reuse their subject ID."""

    def __init__(self, base_dir: Path) -> None:
        self.folder = base_dir
        self.rows: dict[str, list[dict]] = {table: [] for table in COLUMNS}
        self._ids = count(1)
        for kind, type_names in TYPE_NAMES.items():
            for name in type_names:
                self.add("type_dictionary", TYPE_IDS[name], kind, name)

    def add(self, table: str, *values: object, **columns: object) -> None:
        """Add a row from positional values in column order and named columns; the rest are null."""
        self.rows[table].append(
            {**dict(zip(COLUMNS[table], values, strict=False)), **columns}
        )

    def save(self) -> Environment:
        """Flush buffered rows to one new Parquet file per table and return the environment."""
        tables_dir = self.folder / "tables"
        for table, rows in self.rows.items():
            table_path = tables_dir / f"{table}.parquet"
            if rows or not table_path.exists():
                table_path.mkdir(parents=True, exist_ok=True)
                arrow_table = pa.Table.from_pylist(rows, pa.schema(COLUMNS[table]))
                # Write, then rename atomically, so a running stream never reads a partial file.
                pq.write_table(arrow_table, table_path / "_incoming")
                (table_path / "_incoming").rename(
                    table_path / f"{next(self._ids):08d}.parquet"
                )
                rows.clear()
        return Environment(
            str(tables_dir), str(tables_dir), reporting=str(self.folder / "reporting")
        )

    def subject(self, name: str | None = None) -> int:
        subject_id = next(self._ids)
        self.add("event_subjects", subject_id, make_uuid(subject_id).bytes, name)
        return subject_id

    def study(self, name: str | None, **columns: object) -> int:
        study_id = self.subject(name)
        self.add(
            "studies", study_id, f"id-{name}", str(make_uuid(study_id)), name, **columns
        )
        return study_id

    def sample(
        self,
        name: str,
        study_id: int | None = None,
        *plate_barcodes: str | None,
        **columns,
    ) -> int:
        """Add a sample and one stock record per plate under the given study."""
        sample_id = self.subject(name)
        self.add(
            "lab_samples", sample_id, "LIMS", name, str(make_uuid(sample_id)), **columns
        )
        for plate_barcode in plate_barcodes:
            self.stock(sample_id, study_id, plate_barcode)
        return sample_id

    def stock(
        self, sample_id: int, study_id: int | None, plate_barcode: str | None
    ) -> None:
        self.add("stock_resource", next(self._ids), sample_id, study_id, plate_barcode)

    def event(
        self,
        event_type: str,
        occurred_at: str | None,
        metadata: list[tuple[str, str | None]] | None = None,
        logged: str | None = None,
        **subjects_by_role: int | list[int],
    ) -> int:
        """Add an event and an event_roles row for each subject in each role."""
        event_id = next(self._ids)
        created_at = parse_time(logged or occurred_at)
        self.add(
            "lab_events",
            event_id,
            TYPE_IDS[event_type],
            parse_time(occurred_at),
            created_at,
            metadata,
        )
        for role, subject_ids in subjects_by_role.items():
            for subject_id in (
                subject_ids if isinstance(subject_ids, list) else [subject_ids]
            ):
                self.add(
                    "event_roles", event_id, subject_id, TYPE_IDS[role], created_at
                )
        return event_id

    def reading(
        self,
        sample_id: int,
        recorded_at: str | None,
        value: float = 5.0,
        assay: str = names.DILUTION_ASSAY,
    ) -> None:
        self.add(
            "qc_result",
            next(self._ids),
            sample_id,
            assay,
            value,
            "ng/ul",
            parse_time(recorded_at),
        )

    def run(
        self,
        *qc_completion_times: str,
        model: str = "NovaSeq",
        qc_seq: int = 1,
        **columns,
    ) -> int:
        """Add a single-lane run with a "qc complete" status at each of the given timestamps."""
        run_id = next(self._ids)
        self.add(
            "iseq_run",
            run_id,
            **{"lanes": [(1, model, "FC1-300V2", qc_seq)], **columns},
        )
        for completed_at in qc_completion_times:
            self.add(
                "iseq_run_status",
                run_id,
                TYPE_IDS["qc complete"],
                parse_time(completed_at),
            )
        return run_id

    def loading(
        self, sample_id: int, study_id: int | None, lane: str | None = "L1", **columns
    ) -> int:
        loading_id = next(self._ids)
        self.add(
            "iseq_flowcell", loading_id, sample_id, study_id, "batch", lane, **columns
        )
        return loading_id

    def product(
        self,
        loading_id: int,
        run_id: int,
        forward_yield_kb: int | None = 1,
        reverse_yield_kb: int | None = 1,
        paths: list[str | None] | None = None,
    ) -> str:
        product_id = f"product-{next(self._ids):04d}"
        self.add(
            "iseq_product_metrics",
            product_id,
            loading_id,
            run_id,
            1,
            forward_yield_kb,
            reverse_yield_kb,
            paths,
        )
        return product_id
