"""Registry of the reports, analyses and models available through the ``report`` command."""

from collections.abc import Callable
from datetime import UTC, timedelta

from pyspark.sql import DataFrame

from lotlake.analytics import batches, compliance, control, events, laboratory
from lotlake.models import forecast, lab_profiles, root_causes
from lotlake.plans import products
from lotlake.plans.cleaning import CleanView
from lotlake.plans.gold import compute_daily_oos_from_clean
from lotlake.reports import (
    deliveries,
    integrity,
    loads,
    profiles,
    rejects,
    repeats,
    sketches,
)


def _forecast_upcoming_weeks(clean: CleanView) -> DataFrame:
    run_date = clean.run_time.astimezone(UTC).date()
    return forecast.forecast_weekly_oos(
        compute_daily_oos_from_clean(clean),
        run_date - timedelta(days=run_date.weekday()),
    )


REPORTS: dict[str, Callable[[CleanView], DataFrame]] = {
    "preview": lambda clean: profiles.preview_tables(clean.raw),
    "column_profile": lambda clean: profiles.column_profile(clean.raw),
    "cast_losses": lambda clean: profiles.cast_losses(clean.raw),
    "rescued_values": lambda clean: profiles.rescued_values(clean.raw),
    "volume_monitor": lambda clean: deliveries.volume_monitor(clean.raw),
    "active_batches": lambda clean: sketches.estimate_active_batches(clean.raw),
    "dominant_keys": lambda clean: sketches.find_heavy_hitters(clean.raw),
    "conflicting_results": lambda clean: repeats.conflicting_results(clean.raw),
    "resent_files": lambda clean: repeats.resent_files(clean.raw),
    "orphan_batches": lambda clean: rejects.orphan_batches(clean.raw),
    "reconciliation": lambda clean: integrity.reconcile_layers(
        clean.raw, clean.stored, clean.run_time
    ),
    "file_lineage": lambda clean: loads.rows_per_file(clean.raw),
    "product_history": lambda clean: products.build_attribute_history(clean.raw),
    "checked_products": products.checked_product_dimension,
    "products_at_manufacture": products.attributes_at_manufacture,
    "conflicting_headers": repeats.conflicting_headers,
    "arrival_lags": deliveries.arrival_lags,
    "scorecard": rejects.scorecard,
    "violation_overlap": rejects.violation_overlap,
    "delivery_gate": rejects.delivery_gate,
    "review_sample": rejects.review_sample,
    "star_integrity": integrity.star_integrity,
    "oos_rates": events.oos_rates,
    "oos_trend": events.oos_trend,
    "worst_machines": events.worst_machines,
    "alarm_episodes": events.alarm_episodes,
    "quality_costs": events.quality_costs,
    "quality_summary": batches.quality_summary,
    "release_metrics": batches.release_metrics,
    "genealogy": batches.genealogy,
    "recall_scope": batches.recall_scope,
    "conformance": laboratory.conformance,
    "process_capability": laboratory.process_capability,
    "result_quantiles": laboratory.result_quantiles,
    "failure_followup": laboratory.failure_followup,
    "trend_signals": control.trend_signals,
    "control_limits": control.trimmed_control_limits,
    "drift": lambda clean: control.fit_drift_regression(clean, origin=clean.run_time),
    "release_exceptions": compliance.release_exceptions,
    "lifecycle_findings": compliance.lifecycle_findings,
    "masked_failures": compliance.masked_failures,
    "carryover_risks": compliance.carryover_risks,
    "profile_clusters": lambda clean: lab_profiles.cluster_profiles(
        lab_profiles.build_batch_profiles(clean)
    ),
    "anomaly_scores": lambda clean: lab_profiles.compute_anomaly_scores(
        lab_profiles.build_batch_profiles(clean)
    ),
    "weekly_forecast": _forecast_upcoming_weeks,
    "root_causes": root_causes.rank_root_causes,
}
