"""SQL statements of what some jobs compute, for checking those jobs with another engine.

Each statement runs over views named after the input tables (``delivered_objects``,
``upload_requests``, ``process_requests``, ``senders``) and returns the job's columns.
The statements are written in the dialect of an embedded single-process SQL engine and
are meant for small test tables; they are not used by the jobs themselves.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

# Job name -> file holding its statement, beside the job's code.
STATEMENT_FILES = {
    "current_listing": "sources/current_listing.sql",
    "check_files": "operators/file_checks.sql",
    "gate_batches": "operators/folder_verdicts.sql",
    "admit_deliveries": "operators/upload_admission.sql",
    "dedupe_upload_requests": "operators/unique_upload_requests.sql",
    "rejected_deliveries_by_sender": "operators/rejected_uploads_per_sender.sql",
    "reconcile_uploads": "operators/upload_reconciliation.sql",
    "upload_sessions_per_sender": "operators/upload_sessions.sql",
    "sender_delivery_daily": "operators/sender_daily_volume.sql",
    "verify_object_digests": "operators/digest_mismatches.sql",
    "duplicate_bodies": "operators/duplicate_body_groups.sql",
    "check_locations": "operators/location_classes.sql",
    "list_location_files": "operators/location_listings.sql",
    "sender_quality_scorecard": "operators/sender_scorecard.sql",
    "ambiguous_location_prefixes": "operators/folder_prefix_pairs.sql",
    # Streams whose final result equals a batch job's, and the hourly counts stream.
    "stream_admit_deliveries": "operators/upload_admission.sql",
    "incremental_gate_batches": "operators/folder_verdicts.sql",
}


def statement(name: str) -> str:
    return (_HERE / STATEMENT_FILES[name]).read_text()


def statements() -> dict[str, str]:
    return {name: statement(name) for name in STATEMENT_FILES}
