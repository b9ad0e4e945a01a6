"""Registry of jobs and built-in analyses, keyed by name."""

from __future__ import annotations

import inspect

from growthloom.jobs.attribution import (
    plan_budget,
    report_acquisition_costs,
    store_credits,
)
from growthloom.jobs.churn import backtest_retention
from growthloom.jobs.economics import compare_budgets, report_tier_economics
from growthloom.jobs.experiments import (
    evaluate_trial,
    ingest_exposures,
    update_daily_summary,
)
from growthloom.jobs.streams import follow, follow_offers, follow_ticket_clusters
from growthloom.jobs.subscribers import (
    correlate_subscribers,
    explain_segments,
    export_subscribers,
    forecast_revenue,
    profile_subscribers,
    report_segments,
    report_tier_mix,
    segment_subscribers,
)
from growthloom.jobs.tickets import (
    explain_ticket_clusters,
    fit_ticket_mixture,
    fit_ticket_model,
    report_cluster_hours,
    segment_tickets,
)
from growthloom.plans import (
    attribution,
    churn,
    economics,
    experiments,
    profiling,
    streams,
    subscribers,
    tickets,
)

JOBS = {
    "ingest-exposures": ingest_exposures,
    "update-daily-summary": update_daily_summary,
    "evaluate-trial": evaluate_trial,
    "store-credits": store_credits,
    "report-acquisition-costs": report_acquisition_costs,
    "plan-budget": plan_budget,
    "report-tier-economics": report_tier_economics,
    "compare-budgets": compare_budgets,
    "backtest-retention": backtest_retention,
    "forecast-revenue": forecast_revenue,
    "segment-tickets": segment_tickets,
    "fit-ticket-model": fit_ticket_model,
    "report-cluster-hours": report_cluster_hours,
    "explain-ticket-clusters": explain_ticket_clusters,
    "fit-ticket-mixture": fit_ticket_mixture,
    "export-subscribers": export_subscribers,
    "profile-subscribers": profile_subscribers,
    "correlate-subscribers": correlate_subscribers,
    "segment-subscribers": segment_subscribers,
    "explain-segments": explain_segments,
    "report-segments": report_segments,
    "report-tier-mix": report_tier_mix,
    "follow": follow,
    "follow-offers": follow_offers,
    "follow-ticket-clusters": follow_ticket_clusters,
}

ANALYSES = {
    name: function
    for module in (
        experiments,
        attribution,
        economics,
        churn,
        tickets,
        subscribers,
        profiling,
        streams,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
