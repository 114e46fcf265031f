"""Registry of the jobs exposed by the CLI, grouped by category."""

from coverlake.plans.identity import duplicates, golden, networks
from coverlake.plans.incremental import claims as claim_loads
from coverlake.plans.incremental import history, summary
from coverlake.plans.medallion import (
    bronze,
    current,
    documents,
    exchange,
    gold,
    layers,
    raw,
    run,
    silver,
)
from coverlake.plans.models import anomalies, frequency, predictions, segments
from coverlake.plans.privacy import erasure, exposure, masks
from coverlake.plans.quality import (
    corrections,
    integrity,
    monitoring,
    profiling,
    rejects,
)
from coverlake.plans.reports import claims as claim_reports
from coverlake.plans.reports import cover, estimates, portfolio, star
from coverlake.streaming import claims as claim_streams
from coverlake.streaming import customers as customer_streams
from coverlake.streaming import policies as policy_streams

JOBS_BY_CATEGORY = {
    "The whole flow": (
        run.medallion_full_run,
        run.medallion_restart,
        layers.silver_from_stored_bronze,
        layers.gold_from_stored_silver,
        layers.database_layers_run,
    ),
    "Raw and bronze": (
        raw.raw_typed_load,
        bronze.bronze_stage,
        bronze.raw_customers_to_bronze,
        documents.identity_json_flatten,
        documents.insurance_json_to_silver,
        documents.json_key_census,
    ),
    "Silver": (
        silver.silver_customer,
        silver.silver_customer_identity,
        silver.silver_customer_policy_relation,
        silver.silver_policies,
        silver.silver_claims,
        silver.silver_underwriting,
        silver.silver_insurance_dataset,
        silver.insurance_recent_days,
        silver.claim_stable_ids,
        current.customers_current,
        current.policies_current,
        current.claims_preview,
    ),
    "Gold": (gold.gold_customer_policy_claim, gold.gold_customer_policy_summary),
    "CSV and databases": (
        exchange.customer_csv_handover,
        exchange.database_policies_load,
        exchange.database_gold_reload,
    ),
    "Load by load": (
        claim_loads.claims_upsert,
        claim_loads.claims_month_backfill,
        history.customer_history,
        history.policy_snapshot_diff,
        summary.gold_summary_incremental,
    ),
    "Data quality": (
        monitoring.credit_score_null_alert,
        monitoring.heavy_claimants,
        monitoring.load_volume_alert,
        monitoring.late_arrival_report,
        rejects.quality_rule_counts,
        rejects.customer_quarantine,
        rejects.customer_default_rules,
        rejects.cutoff_impact,
        rejects.parse_failure_shapes,
        profiling.staging_type_inference,
        profiling.staging_column_profile,
        profiling.duplicate_key_report,
        profiling.approx_hot_keys,
        integrity.orphan_keys,
        integrity.gold_join_fanout,
        integrity.claim_amount_reconciliation,
        integrity.policy_control_exceptions,
        integrity.customer_source_conflicts,
        corrections.policy_money_misreadings,
        corrections.orphan_key_repairs,
        corrections.customer_age_mismatches,
    ),
    "Privacy": (
        masks.customer_middle_mask,
        masks.gold_salted_export,
        exposure.shared_identity_numbers,
        exposure.reidentification_risk,
        erasure.customer_erasure,
    ),
    "Identity": (
        duplicates.customer_near_duplicates,
        networks.identity_clusters,
        networks.coinsured_groups,
        networks.investigation_distance,
        golden.customer_golden_record,
    ),
    "Reports": (
        star.claims_star_schema,
        portfolio.customer_overview,
        portfolio.premium_claims_rollup,
        portfolio.approval_by_credit_band,
        cover.cover_periods,
        cover.monthly_earned_premium,
        cover.policy_renewal_rates,
        cover.claims_outside_cover,
        cover.claim_underwriting_asof,
        claim_reports.claim_development_triangle,
        claim_reports.claim_reserve_estimates,
        claim_reports.coverage_exhaustion,
        claim_reports.duplicate_claim_suspects,
        claim_reports.claim_status_transitions,
        estimates.approx_monthly_distinct,
        estimates.approx_claim_quantiles,
        estimates.claims_audit_sample,
    ),
    "Models": (
        predictions.investigation_model,
        predictions.approval_model,
        predictions.claim_severity_model,
        frequency.claim_frequency_model,
        predictions.credit_score_imputation,
        segments.customer_segments,
        anomalies.claim_anomaly_scores,
    ),
    "Streams over a whole feed": (
        customer_streams.stream_silver_customer,
        customer_streams.stream_credit_null_alert,
        policy_streams.stream_relation_dedupe,
        policy_streams.stream_policy_underwriting_match,
        claim_streams.stream_claims_enriched,
        claim_streams.stream_daily_claim_totals,
        claim_streams.stream_heavy_claimants,
    ),
}

JOBS = {job.__name__: job for jobs in JOBS_BY_CATEGORY.values() for job in jobs}

# These jobs depend on tables written by other jobs, not just on the source feeds.
MAINTENANCE_JOBS = {
    job.__name__: job
    for job in (
        gold.rebuild_gold_claims,
        gold.rebuild_gold_summary,
        erasure.erase_due_customers,
    )
}

STREAMS = {
    stream.name: stream
    for stream in (
        customer_streams.SilverCustomerStream,
        customer_streams.MissingScoreWindows,
        policy_streams.LatestTermStream,
        policy_streams.DecisionMatchStream,
        claim_streams.EnrichedClaimStream,
        claim_streams.DailyTotalStream,
        claim_streams.HeavyClaimantStream,
    )
}
