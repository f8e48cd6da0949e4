"""Job registry. Each job takes a SparkSession and an input directory, and returns a DataFrame."""

from panelspark.plans.districts import effects, episodes, panel, reporting
from panelspark.plans.exposure import missingness, windows
from panelspark.plans.ingest import (
    audit,
    edited_csv,
    inbox,
    misspellings,
    storm_lists,
    workbooks,
)
from panelspark.plans.maintenance import corrections, export, refresh, revisions
from panelspark.plans.models import (
    challengers,
    evaluation,
    final,
    forecast,
    learners,
    matrix,
    outside,
    validation,
)
from panelspark.plans.preparation import (
    coverage,
    cyclones,
    doses,
    features,
    merge,
    run,
    weather,
)
from panelspark.plans.scores import reports
from panelspark.plans.weather import gaps, quality
from panelspark.streaming import aggregates, alerts, exposure, intake

_JOB_FUNCTIONS = (
    doses.dose_panel,
    weather.monthly_weather,
    cyclones.cyclone_months,
    merge.merged_panel,
    merge.panel_profile,
    features.feature_table,
    features.drop_labels,
    run.study_preparation_run,
    run.study_from_files,
    run.study_from_stage_csv,
    merge.merge_stage,
    features.feature_stage,
    coverage.calendar_coverage,
    workbooks.dose_workbook_ingest,
    workbooks.weather_workbooks_to_monthly,
    storm_lists.cyclone_file_ingest,
    storm_lists.csv_column_types,
    audit.province_spellings,
    misspellings.province_alias_candidates,
    audit.rejected_rows,
    audit.upload_header_check,
    audit.cyclone_date_check,
    inbox.import_files,
    edited_csv.load_dose_csv,
    export.sorted_csv_export,
    corrections.dose_corrections_merge,
    corrections.dose_panel_refresh,
    refresh.refresh_study,
    revisions.drop_label_revisions,
    gaps.imputed_weather,
    gaps.iterative_neighbour_fill,
    gaps.past_only_weather_features,
    quality.weather_reading_faults,
    quality.imputation_backtest,
    missingness.missingness_report,
    missingness.missingness_tables,
    missingness.missingness_bootstrap,
    windows.exposure_windows,
    panel.district_month_panel,
    panel.province_month_completion,
    panel.annual_completion_rollup,
    panel.worst_district_drops,
    panel.lag_label_agreement,
    panel.approx_reporting_districts,
    effects.drop_cyclone_association,
    effects.weather_drop_correlation,
    effects.cyclone_event_study,
    effects.storm_impact,
    effects.cyclone_fixed_effects,
    effects.adjusted_drop_odds,
    episodes.drop_recovery,
    episodes.reporting_gaps,
    reporting.dose_outliers,
    reporting.report_delays,
    final.stacked_model_fit,
    final.final_predictions,
    final.overlap_report,
    final.saved_model_scoring,
    final.tree_attributions,
    final.attribution_ranking,
    final.attribution_plot_table,
    validation.holdout_evaluation,
    validation.stack_permutation_importance,
    validation.learner_comparison,
    validation.cyclone_feature_gain,
    validation.repeated_cv,
    validation.feature_set_comparison,
    validation.threshold_sensitivity,
    validation.forward_validation,
    validation.province_grouped_cv,
    evaluation.study_evaluation_run,
    outside.evaluate_outside_table,
    matrix.feature_matrix,
    matrix.stratified_split,
    matrix.stratified_folds,
    matrix.approx_feature_quantiles,
    learners.logistic_fit,
    learners.naive_bayes_scores,
    learners.forest_scores,
    learners.boosted_scores,
    learners.out_of_fold_scores,
    forecast.next_month_drop_forecast,
    challengers.challenger_comparison,
    reports.fold_metrics,
    reports.cv_metric_comparison,
    reports.roc_curve_points,
    reports.approx_roc_auc,
    reports.score_calibration,
    reports.scored_cyclone_overlap,
    reports.logged_attribution_summary,
    aggregates.stream_monthly_weather,
    aggregates.stream_latest_reports,
    aggregates.stream_score_monitor,
    alerts.stream_drop_alerts,
    exposure.stream_exposed_reports,
    intake.stream_workbook_intake,
)
JOBS = {job.__name__: job for job in _JOB_FUNCTIONS}
