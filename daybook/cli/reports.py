"""Registry of the audits, reports and models available to ``daybook report --name``.

Each builder takes DataFrames. Its parameter names must match the CLI options that supply them.
"""

from daybook.audits import contents, fetches, previews, reconciliation, staging, tables
from daybook.models import low_rating, outcome_codes, segments, volume_forecast
from daybook.plans import maintenance, session_history
from daybook.reports import agents, contacts, presence, queues, tickets

REPORT_BUILDERS = {
    "failed_day_report": fetches.failed_event_days,
    "load_counts": fetches.count_loads,
    "refetch_plan": fetches.uncovered_ranges,
    "fetch_outage_streaks": fetches.outages,
    "reply_verdict_counts": previews.verdict_counts,
    "required_columns_gate": previews.missing_fields,
    "infer_columns": previews.event_layouts,
    "affected_rows": previews.merge_effects,
    "quarantine_days": previews.days_set_aside,
    "schema_drift_report": contents.fields_sent,
    "conversion_reject_report": contents.rejected_values,
    "late_change_profile": contents.changes_by_age,
    "merge_conflict_check": staging.judge_repeated_keys,
    "merge_change_feed": staging.staged_changes,
    "sessions_reconciliation": reconciliation.reconcile_sessions,
    "events_reconciliation": reconciliation.reconcile_events,
    "sessions_vanished_upstream": reconciliation.vanished_sessions,
    "sessions_events_crosscheck": reconciliation.unmatched_pickups,
    "sessions_quality_check": tables.check_sessions,
    "stray_events_audit": tables.stray_events,
    "lost_day_detection": tables.unusual_days,
    "payload_compaction": maintenance.compact_replies,
    "session_version_history": session_history.version_history,
    "session_durations_parse": tickets.durations_in_seconds,
    "ticket_journeys": tickets.journeys,
    "queue_transfer_flows": tickets.transfer_flows,
    "bot_containment": tickets.containment,
    "queue_daily_service": queues.daily_service,
    "approx_wait_percentiles": queues.duration_percentiles,
    "top_outcomes_by_queue": queues.top_outcomes,
    "queue_peak_backlog": queues.peak_backlog,
    "repeat_contact_rate": contacts.repeat_rate,
    "approx_active_contacts": contacts.active_contacts,
    "approx_frequent_contacts": contacts.frequent_contacts,
    "contact_identity_clusters": contacts.identity_clusters,
    "agent_scorecard": agents.scorecards,
    "agent_handoff_rank": agents.handoff_rank,
    "agent_shifts": presence.shifts,
    "agent_state_time": presence.time_in_state,
    "pickup_agent_state": presence.state_at_pickup,
    "staffing_vs_demand": presence.staffing,
    "low_rating_model": low_rating.score_low_ratings,
    "outcome_code_suggestion": outcome_codes.suggest_outcomes,
    "queue_volume_forecast": volume_forecast.forecast_volumes,
    "session_segments": segments.describe_segments,
}
