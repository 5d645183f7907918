"""Constants for values that the laboratory's systems write to the event log and warehouse."""

# Values of the `kind` column in the type dictionary.
EVENT_TYPE = "event_type"
ROLE_TYPE = "role_type"
RUN_STATUS = "run_status"

# Event types.
MANIFEST_CREATED = "sample_manifest.created"
MANIFEST_UPLOADED = "sample_manifest.updated"
LABWARE_RECEIVED = "labware.received"
ORDER_MADE = "order_made"
LIBRARY_START = "library_start"
LIBRARY_COMPLETE = "library_complete"
SEQUENCING_START = "sequencing_start"
SEQUENCING_COMPLETE = "sequencing_complete"
LABWARE_TRANSFERRED = "labware.transferred"

# Sample stages in processing order, mapped to their report column names.
STAGE_COLUMNS = {
    MANIFEST_UPLOADED: "manifest_uploaded",
    LABWARE_RECEIVED: "labware_received",
    ORDER_MADE: "order_made",
    LIBRARY_START: "library_start",
    LIBRARY_COMPLETE: "library_complete",
    SEQUENCING_START: "sequencing_run_start",
    SEQUENCING_COMPLETE: "sequencing_qc_complete",
}
STAGES = tuple(STAGE_COLUMNS)
MILESTONES = tuple(STAGE_COLUMNS.values())

# Roles that a subject can hold in an event.
SAMPLE = "sample"
LABWARE = "labware"
STUDY = "study"
PROJECT = "project"
SOURCE_LABWARE = "source_labware"
TARGET_LABWARE = "target_labware"

# Event metadata keys and sequencing result values.
LIBRARY_TYPE_KEY = "library_type"
PRIORITY_KEY = "priority"
RESULT_KEY = "result"
PASSED = "passed"
FAILED = "failed"

# The assay that measures a sample's working dilution.
DILUTION_ASSAY = "Working Dilution - Plate Reader v1.0"

# The status at which a run becomes billable.
QC_COMPLETE = "qc complete"

# Lane QC results, as stored in the qc_seq flag.
LANE_PASSED = 1
LANE_FAILED = 0

# Spike-in control studies, which are not billable.
CONTROL_STUDIES = ("Heron PhiX", "Illumina Controls", "Comp PhiX")

# The supplier name for negative control wells, which should contain no DNA.
NEGATIVE_CONTROL = "Negative control"

# List delimiters for tracking and billing reports.
TRACKING_SEPARATOR = "; "
BILLING_SEPARATOR = ";"
