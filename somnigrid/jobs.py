"""Registry of jobs that can be run by name from the command line."""

from __future__ import annotations

from somnigrid.audits import (
    exports,
    file_contents,
    heart_rate_faults,
    live_feed,
    profiles,
    quarantine,
    wristband,
)
from somnigrid.devices import (
    accelerometer,
    applewatch,
    ecg,
    emfit,
    empatica,
    fitbit,
    polar,
    ticwatch,
)
from somnigrid.heart_rate import by_phase, comparison, curves, seconds, series
from somnigrid.models import (
    accelerometer_calibration,
    body_states,
    bootstrap,
    classifiers,
    correction,
    device_calibration,
    reliability,
    sleep_stages,
)
from somnigrid.physiology import (
    arousal,
    exercise,
    pulse,
    sleep,
    sleep_scoring,
    variability,
)
from somnigrid.plans import (
    csv_export,
    fusion,
    ingest,
    preprocess,
    protocol,
    refresh,
    release_changes,
    resampling,
    resume,
    scored_epochs,
    segmentation,
    training_set,
    tree_sync,
    upkeep,
    visits,
    watch_merge,
)
from somnigrid.sources import catalog
from somnigrid.streaming.heart_rates import (
    FusedHeartRates,
    HighHeartRateAlerts,
    PhaseHeartRate,
    WatchReferencePairs,
)
from somnigrid.streaming.late_rows import FeedRouter, UploadRouter
from somnigrid.streaming.strap_ingest import StrapIngest
from somnigrid.streaming.wristband import (
    ActivityMinutes,
    ChannelStatus,
    SecondMedians,
    WearSessions,
)

# Each job takes a SparkSession and a study directory and returns a DataFrame. Jobs with ``output_dir`` also write tables.
BATCH_JOBS = {
    job.__name__: job
    for job in (
        training_set.prepare_cohort,
        preprocess.preprocess_devices,
        fusion.fuse_devices,
        fusion.fuse_ready_made_tables,
        segmentation.segment_protocol,
        segmentation.segment_protocol_absolute,
        training_set.publish_training_set,
        refresh.refresh_late_subjects,
        release_changes.release_late_uploads,
        upkeep.release_per_protocol_set,
        resume.resume_cohort_run,
        watch_merge.merge_applewatch_exports,
        csv_export.export_device_csv,
        csv_export.convert_to_device_csv,
        csv_export.export_training_csv,
        csv_export.publish_training_csv,
        scored_epochs.publish_scored_epochs,
        ingest.summarize_export_tree,
        tree_sync.sync_tree,
        catalog.catalog_export_files,
        protocol.phase_bounds,
        visits.visit_phases,
        resampling.downsample_channels,
        resampling.site_zone_clock,
        accelerometer.accelerometer_features,
        accelerometer.activity_epochs,
        empatica.normalize_empatica,
        emfit.normalize_emfit,
        ticwatch.normalize_ticwatch,
        polar.normalize_polar,
        fitbit.normalize_fitbit,
        applewatch.normalize_applewatch,
        ecg.import_external_tables,
        exports.missing_exports,
        exports.copied_recordings,
        exports.overlapping_recordings,
        quarantine.quarantine_unreadable_rows,
        live_feed.reconcile_live_feed,
        file_contents.polar_recordings,
        file_contents.emfit_column_profile,
        wristband.channel_fanout_audit,
        wristband.sampling_rate_audit,
        wristband.wristband_clock_drift,
        wristband.off_wrist_periods,
        profiles.approx_channel_quantiles,
        profiles.approx_covered_seconds,
        heart_rate_faults.heart_rate_mask_audit,
        heart_rate_faults.recording_gaps,
        heart_rate_faults.phase_coverage,
        heart_rate_faults.stuck_sensor_runs,
        heart_rate_faults.heart_rate_spikes,
        seconds.heart_rate_seconds,
        by_phase.phase_heart_rate_summary,
        by_phase.cohort_protocol_curve,
        comparison.device_agreement,
        comparison.device_pair_concordance,
        comparison.error_by_activity_level,
        comparison.device_clock_lag,
        comparison.nearest_reference_reading,
        series.fill_heart_rate_gaps,
        series.rolling_heart_rate,
        series.consensus_heart_rate,
        curves.smooth_heart_rate,
        curves.simplify_heart_rate_trace,
        variability.heart_rate_variability,
        variability.variability_spectrum,
        pulse.pulse_rate_from_waveform,
        pulse.pulse_beat_detection,
        arousal.skin_conductance_responses,
        arousal.tag_event_response,
        sleep.sleep_wake_minutes,
        sleep.sleep_summary,
        sleep_scoring.validate_sleep_wake,
        exercise.activity_bouts,
        exercise.exercise_recovery,
        exercise.exercise_change_points,
        bootstrap.bootstrap_device_error,
        accelerometer_calibration.calibrate_accelerometer,
        device_calibration.robust_device_calibration,
        reliability.source_reliability,
        correction.learn_heart_rate_correction,
        classifiers.learn_phase_classifier,
        classifiers.learn_activity_level,
        body_states.cluster_body_states,
        sleep_stages.learn_sleep_stages,
    )
}

LIVE_JOBS = {
    "second_medians": SecondMedians,
    "channel_status": ChannelStatus,
    "activity_minutes": ActivityMinutes,
    "wear_sessions": WearSessions,
    "late_row_routing": UploadRouter,
    "feed_routing": FeedRouter,
    "polar_ingest": StrapIngest,
    "fused_heart_rates": FusedHeartRates,
    "high_heart_rate_alerts": HighHeartRateAlerts,
    "phase_heart_rate": PhaseHeartRate,
    "watch_reference_pairs": WatchReferencePairs,
}
