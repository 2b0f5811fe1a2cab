"""Registry of all jobs.

A job is a function ``(spark, source, destination=None, **options) -> DataFrame``. It reads tables
from the ``source`` directory, applies the changes that earlier jobs wrote to ``destination``, and
writes its own changes there too. Without a destination, it does a dry run in a scratch directory.
"""

from dialbook.plans.calls.coverage import campaign_call_coverage
from dialbook.plans.calls.duplicates import dedupe_call_records
from dialbook.plans.campaigns.contacts import (
    contact_history,
    merge_contacts_keep_filled,
    prepare_contacts,
    preview_contact_changes,
)
from dialbook.plans.campaigns.corrections import (
    find_day_first_dates,
    find_mangled_contact_keys,
)
from dialbook.plans.campaigns.loads import (
    enrol_new_members_only,
    link_details_by_row,
    load_campaign,
    load_campaign_contacts,
    load_campaign_countries,
    load_campaign_details,
    load_campaign_memberships,
    load_campaign_rejects,
    load_campaign_with_date_layouts,
    resume_campaign_load,
)
from dialbook.plans.campaigns.lookups import (
    attach_countries_by_contact,
    resolve_lookup_ids,
    unresolved_lookup_names,
)
from dialbook.plans.campaigns.quality import (
    campaign_file_quality,
    duplicate_contact_conflicts,
)
from dialbook.plans.events.contents import (
    delivery_lag_quantiles,
    extract_typed_events,
    flatten_event_payloads,
    payload_schema_profile,
)
from dialbook.plans.events.rejections import diagnose_signature_failures
from dialbook.plans.events.verification import (
    backfill_signed_events,
    resign_archived_events,
)
from dialbook.plans.identity.clusters import (
    contact_identity_clusters,
    merge_duplicate_contacts,
)
from dialbook.plans.identity.names import similar_contact_names
from dialbook.plans.learning.anomalies import flag_anomalous_files
from dialbook.plans.learning.answers import predict_call_answer
from dialbook.plans.learning.countries import predict_contact_country
from dialbook.plans.learning.headers import infer_upload_columns
from dialbook.plans.learning.matching import learn_contact_matching
from dialbook.plans.reports.attributes import (
    attribute_catalog,
    frequent_attribute_values,
    latest_contact_attributes,
)
from dialbook.plans.reports.exports import export_call_sheets, export_contacts_csv
from dialbook.plans.reports.reach import (
    approx_campaign_reach,
    campaign_overlap,
    campaign_reach_rollup,
)
from dialbook.plans.upkeep.audits import (
    audit_references,
    find_incomplete_loads,
    reconcile_campaign_countries,
)
from dialbook.plans.upkeep.repairs import (
    collapse_repeated_memberships,
    compact_table,
    dedupe_details,
    purge_campaign,
    repair_stored_contacts,
)
from dialbook.plans.uploads.history import repeated_uploads, upload_header_drift
from dialbook.plans.uploads.loads import load_campaign_file, load_uploaded_files
from dialbook.plans.uploads.parsing import (
    read_uploaded_csv,
    unpivot_uploaded_attributes,
    validate_uploads,
)
from dialbook.plans.uploads.recovery import recover_refused_uploads
from dialbook.plans.users.credentials import (
    audit_password_hashes,
    provision_credentials,
    provision_missing_credentials,
    verify_new_credentials,
)
from dialbook.streaming.events import (
    ingest_signed_events,
    stream_drop_replays,
    stream_events_with_contacts,
    stream_hourly_verdicts,
    stream_latest_tracking_status,
)
from dialbook.streaming.uploads import stream_campaign_uploads
from dialbook.streaming.upserts import stream_contact_upserts, stream_email_updates

__all__ = [
    "approx_campaign_reach",
    "attach_countries_by_contact",
    "attribute_catalog",
    "audit_password_hashes",
    "audit_references",
    "backfill_signed_events",
    "campaign_call_coverage",
    "campaign_file_quality",
    "campaign_overlap",
    "campaign_reach_rollup",
    "collapse_repeated_memberships",
    "compact_table",
    "contact_history",
    "contact_identity_clusters",
    "dedupe_call_records",
    "dedupe_details",
    "delivery_lag_quantiles",
    "diagnose_signature_failures",
    "duplicate_contact_conflicts",
    "enrol_new_members_only",
    "export_call_sheets",
    "export_contacts_csv",
    "extract_typed_events",
    "find_day_first_dates",
    "find_incomplete_loads",
    "find_mangled_contact_keys",
    "flag_anomalous_files",
    "flatten_event_payloads",
    "frequent_attribute_values",
    "infer_upload_columns",
    "ingest_signed_events",
    "latest_contact_attributes",
    "learn_contact_matching",
    "link_details_by_row",
    "load_campaign",
    "load_campaign_contacts",
    "load_campaign_countries",
    "load_campaign_details",
    "load_campaign_file",
    "load_campaign_memberships",
    "load_campaign_rejects",
    "load_campaign_with_date_layouts",
    "load_uploaded_files",
    "merge_contacts_keep_filled",
    "merge_duplicate_contacts",
    "payload_schema_profile",
    "predict_call_answer",
    "predict_contact_country",
    "prepare_contacts",
    "preview_contact_changes",
    "provision_credentials",
    "provision_missing_credentials",
    "purge_campaign",
    "read_uploaded_csv",
    "reconcile_campaign_countries",
    "recover_refused_uploads",
    "repair_stored_contacts",
    "repeated_uploads",
    "resign_archived_events",
    "resolve_lookup_ids",
    "resume_campaign_load",
    "similar_contact_names",
    "stream_campaign_uploads",
    "stream_contact_upserts",
    "stream_drop_replays",
    "stream_email_updates",
    "stream_events_with_contacts",
    "stream_hourly_verdicts",
    "stream_latest_tracking_status",
    "unpivot_uploaded_attributes",
    "unresolved_lookup_names",
    "upload_header_drift",
    "validate_uploads",
    "verify_new_credentials",
]
