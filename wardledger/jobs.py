"""Job registry, grouped by topic.

Each job takes a SparkSession and a directory of input tables, and returns a DataFrame. Jobs that
write data also take an `output` directory, which defaults to a new one under the cluster's shared
directory.
"""

from wardledger.plans.audit import deliveries, migration, progress, reconciliation
from wardledger.plans.estimates import sketches
from wardledger.plans.ingest import conversions, inspection, staging
from wardledger.plans.loading import all_tables, normalize, provisioning, single_tables
from wardledger.plans.matching import aliases, identities
from wardledger.plans.models import anomalies, coding, demand, segments, stay_length
from wardledger.plans.quality import constraints, design, profiles, rules
from wardledger.plans.repair import diagnoses, patients, versions
from wardledger.plans.reports import bundles, extracts, revenue, staff, stays
from wardledger.plans.upkeep import compaction, merging, withdrawal
from wardledger.streaming import charges, conflicts, exports, loads, takings

JOBS_BY_TOPIC = {
    "ingest": [
        staging.stage_export_files,
        inspection.repair_export_documents,
        inspection.find_redelivered_files,
        inspection.export_key_census,
        inspection.export_field_errors,
        conversions.convert_serial_dates,
        conversions.parse_payment_times,
    ],
    "loading": [
        normalize.normalize_export,
        provisioning.provision_warehouse,
        all_tables.normalize_staged_lines,
        all_tables.load_incremental,
        all_tables.load_all_or_nothing,
        all_tables.load_majority_versions,
        all_tables.load_rejection_reasons,
        all_tables.backfill_batches,
        all_tables.resume_interrupted_load,
        single_tables.load_staffs,
        single_tables.load_services,
        single_tables.load_patients,
        single_tables.load_receipts,
        single_tables.load_visits,
        single_tables.load_diagnosis,
        single_tables.load_service_details,
    ],
    "upkeep": [
        compaction.compact_warehouse,
        merging.merge_warehouses,
        withdrawal.withdraw_batch,
    ],
    "quality": [
        profiles.table_row_counts,
        profiles.non_null_profile,
        profiles.staging_preview,
        profiles.column_profile,
        profiles.batch_completeness_drift,
        profiles.staff_lookup_coverage,
        constraints.check_primary_keys,
        constraints.check_unique_staff_names,
        constraints.check_required_values,
        constraints.check_foreign_keys,
        constraints.check_text_lengths,
        constraints.check_line_amounts,
        constraints.check_receipt_times,
        rules.check_warehouse_rules,
        design.check_dependencies,
        design.discover_minimal_keys,
        design.propose_normal_form,
    ],
    "audit": [
        reconciliation.line_disposition,
        reconciliation.reconcile_collections,
        reconciliation.visit_fanout,
        progress.load_coverage,
        progress.scope_details_to_batch,
        progress.assign_repeatable_keys,
        progress.unapplied_changes,
        deliveries.repeated_lines,
        deliveries.late_line_restatements,
        migration.compare_with_rebuild,
    ],
    "repair": [
        patients.upsert_patients,
        versions.service_price_history,
        versions.consolidate_receipts,
        diagnoses.split_secondary_diagnoses,
    ],
    "matching": [
        identities.patient_identity_clusters,
        identities.similar_patients,
        aliases.merge_staff_aliases,
    ],
    "reports": [
        revenue.revenue_rollup,
        revenue.department_payer_revenue,
        revenue.cashier_daily_close,
        revenue.top_services,
        revenue.patient_statements,
        staff.staff_workload,
        staff.referral_rank,
        stays.length_of_stay_by_diagnosis,
        stays.readmissions,
        stays.daily_inpatient_census,
        bundles.frequent_service_bundles,
        extracts.denormalize_warehouse,
        extracts.sample_warehouse,
    ],
    "estimates": [
        sketches.approx_entity_counts,
        sketches.approx_charge_quantiles,
        sketches.approx_rolling_patients,
        sketches.heavy_join_keys,
    ],
    "models": [
        coding.suggest_icd_codes,
        coding.classify_fee_groups,
        stay_length.predict_length_of_stay,
        segments.segment_patients,
        demand.forecast_department_load,
        anomalies.score_billing_anomalies,
    ],
    "streaming": [
        exports.stream_export_files,
        exports.watch_export_feed,
        loads.stream_incremental_load,
        charges.stream_new_charges,
        conflicts.stream_key_conflicts,
        takings.stream_daily_collections,
        takings.stream_cashier_shifts,
    ],
}

JOBS = {job.__name__: job for jobs in JOBS_BY_TOPIC.values() for job in jobs}
