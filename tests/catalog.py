"""The queries under test, by name, as library functions of (spark, base_dir)."""

from vaxgrid.operators import dimensions as dims
from vaxgrid.streaming import jobs as streams
from vaxgrid.plans import (
    activity, area_totals, civil, client_merge, clinical, document_analytics,
    document_views as views, dose_uptake, edit_history, hierarchy, masking, messages, outreach, registry_discrepancies, repair, stock,
)

QUERIES = {
    "stock_activity_report": stock.stock_activity_report,
    "stock_contact_report": stock.stock_contact_report,
    "stock_by_facility_month": stock.stock_by_facility_month,
    "stock_running_balance": stock.stock_running_balance,
    "negative_stock_balances": stock.negative_stock_balances,
    "facility_dimension": dims.facility_dimension_query,
    "clinical_facility_dimension": dims.clinical_facility_dimension_query,
    "provider_directory": dims.provider_directory_query,
    "dose_records": clinical.dose_records_query,
    "encounter_report": clinical.build_encounter_report,
    "registration_report": clinical.build_registration_report,
    "unique_encounter_report": clinical.build_unique_encounter_report,
    "facility_activity_report": activity.build_facility_activity_report,
    "activity_attendance": activity.activity_attendance_query,
    "growth_flags": activity.growth_flags_query,
    "civil_registration_list": civil.civil_registration_list_query,
    "health_worker_roster": hierarchy.health_worker_roster_query,
    "location_hierarchy_export": hierarchy.location_hierarchy_export_query,
    "location_tag_listing": hierarchy.location_tag_listing_query,
    "resubmitted_events": document_analytics.resubmitted_events_query,
    "provider_monthly_activity": document_analytics.provider_monthly_activity_query,
    "encounter_document_reconciliation": document_analytics.encounter_document_reconciliation_query,
    "sync_changes_since": document_analytics.sync_changes_since_query,
    "duplicate_encounter_groups": repair.duplicate_encounter_groups_query,
    "count_invalid_org_units": repair.count_invalid_org_units_query,
    "stock_changes_since": stock.stock_changes_since_query,
    "activity_dose_matching": activity.activity_dose_matching_query,
    "defaulter_list": outreach.run_defaulter_list_job,
    "basic_vaccination_coverage": outreach.basic_vaccination_coverage_query,
    "national_monthly_return": outreach.run_national_monthly_return_job,
    "aefi_preceding_doses": outreach.aefi_preceding_doses_query,
    "merge_duplicate_clients": client_merge.merge_duplicate_clients_job,
    "repair_invalid_org_units": repair.repair_invalid_org_units_query,
    "concept_audit_columns": repair.concept_audit_columns_query,
    "dose_uptake_by_age": dose_uptake.dose_uptake_by_age_query,
    "registry_discrepancies": registry_discrepancies.registry_discrepancies_job,
    "dose_totals_by_area": area_totals.dose_totals_by_area_query,
    "missing_sync_ids": document_analytics.missing_sync_ids_query,
    "duplicate_client_candidates": document_analytics.duplicate_client_candidates_query,
    "child_name_messages": messages.child_name_messages_query,
    "contact_status_messages": messages.contact_status_messages_query,
    "unpack_sync_envelopes": messages.unpack_sync_envelopes_job,
    "family_groups": hierarchy.family_groups_query,
    "location_ancestry_closure": hierarchy.location_ancestry_closure_query,
    "void_duplicate_encounters": repair.void_duplicate_encounters_job,
    "ingest_stock_uploads": messages.ingest_stock_uploads_job,
    "link_photo_files": messages.link_photo_files_job,
    "client_id_mapping": masking.client_id_mapping_query,
    "mask_client_metadata": masking.mask_client_metadata_query,
    "mask_client_documents": masking.mask_client_documents_query,
    "remap_client_references": masking.remap_client_references_query,
    "mask_document_ids": masking.mask_document_ids_query,
    "stream_contact_status": streams.stream_contact_status,
    "stream_child_names": streams.stream_child_names,
    "stream_event_view": streams.stream_event_view,
    "stream_daily_dose_counts": streams.stream_daily_dose_counts,
    "stream_document_upserts": streams.stream_document_upserts,
    "view_event": views.view_event_query,
    "client_edit_history": edit_history.client_edit_history_query,
    "view_client": views.view_client_query,
    "view_birth_event_obs": views.obs_query("birth_event"),
    "view_vaccination": views.header_query("vaccination"),
    "view_birth_event": views.header_query("birth_event"),
    "view_growth_monitoring": views.header_query("growth_monitoring"),
    "view_recurring_service": views.header_query("recurring_service"),
    "view_death_event": views.header_query("death_event"),
    "view_aefi_event": views.header_query("aefi_event"),
    "view_vaccination_obs": views.obs_query("vaccination"),
    "view_recurring_service_obs": views.obs_query("recurring_service"),
    "view_death_event_obs": views.obs_query("death_event"),
    "view_aefi_event_obs": views.obs_query("aefi_event"),
    "view_growth_monitoring_obs": views.obs_query("growth_monitoring"),
}
