"""Catalog of all jobs, keyed by name, for the CLI and schedulers."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple, get_type_hints

from pyspark.sql import DataFrame

from millrace.plans import Query
from millrace.plans.carts import (
    abandonment,
    actions,
    affinity,
    changelog,
    demand,
    pricing,
    recommendations,
    removal_model,
    removals,
    state,
    takeover,
)
from millrace.plans.enrichment import bounds, lapses, links, live, settled, versioned
from millrace.plans.items import (
    csv_loads,
    history,
    ordered_windows,
    publishing,
    topic_views,
)
from millrace.plans.pageviews import (
    audience,
    browsers,
    counts,
    intake,
    lateness,
    navigation,
    popularity,
    sessions,
    wall_clock,
)
from millrace.plans.topics import (
    fields,
    frames,
    offsets,
    own_tables,
    placement,
    repartitioning,
    router,
    stalls,
)
from millrace.streaming.job import RunningJob


class Entry(NamedTuple):
    """A catalog entry. ``query`` runs once over a folder of tables; ``job`` is its resumable variant, if any.

    Reports have no ``job`` but may have a ``live`` variant: a streaming job that keeps the same result up to date.
    """

    query: Query
    job: Callable[..., RunningJob | DataFrame] | None = None
    live: Callable[..., RunningJob] | None = None

    def as_stream(self) -> Entry | None:
        """Return this entry as a streaming job, or ``None`` if it is not one and has no live variant."""
        if self.live:
            return Entry(self.query, self.live)
        return self if self.kind == "stream" else None

    @property
    def entry_point(self) -> Callable[..., RunningJob | DataFrame]:
        """The function invoked by the CLI. Its keyword parameters are the job's options."""
        return self.job or self.query

    @property
    def purpose(self) -> str:
        return self.query.__doc__.splitlines()[0]

    @property
    def kind(self) -> str:
        """The job type: ``stream`` for a streaming job, ``batch`` for a one-off table write, otherwise ``report``."""
        if self.job is None:
            return "report"
        return "stream" if get_type_hints(self.job)["return"] is RunningJob else "batch"


_ENTRIES = (
    Entry(csv_loads.items_csv_load, csv_loads.start_csv_load),
    Entry(csv_loads.items_csv_strict_load, csv_loads.start_strict_csv_load),
    Entry(history.items_changelog, history.start_item_changelog),
    Entry(history.item_price_history, history.rebuild_price_history),
    Entry(ordered_windows.items_window_by_id, ordered_windows.start_ordered_windows),
    Entry(ordered_windows.items_window_by_price),
    Entry(ordered_windows.items_wall_clock_view, ordered_windows.start_wall_clock_view),
    Entry(publishing.items_topic_publish, publishing.publish_items),
    Entry(publishing.items_json_publish, publishing.publish_items_as_json),
    Entry(publishing.items_filtered_copy, publishing.start_filtered_copy),
    Entry(topic_views.all_items_view, topic_views.start_avro_items_view),
    Entry(topic_views.items_json_decode, topic_views.start_json_items_view),
    Entry(topic_views.items_table_upsert, topic_views.start_items_table),
    Entry(bounds.enrichment_bound_sweep),
    Entry(lapses.tax_status_lapses),
    Entry(links.dangling_ids),
    Entry(live.split_streams_publish, live.publish_split_streams),
    Entry(live.items_brand_interval_join, live.start_brand_join),
    Entry(live.enriched_items_view, live.start_enriched_view),
    Entry(live.enriched_items_publish, live.start_enriched_topic),
    Entry(live.enriched_items_outer, live.start_outer_enrichment),
    Entry(settled.brand_window_prices, settled.start_brand_prices),
    Entry(live.enriched_items_from_messages, live.start_enrichment_from_messages),
    Entry(live.enriched_topic_readback, live.start_enriched_readback),
    Entry(versioned.enriched_items_as_of, live=versioned.start_as_of_enrichment),
    Entry(versioned.enriched_items_current, versioned.start_current_enrichment),
    Entry(abandonment.abandoned_carts, abandonment.start_abandoned_carts),
    Entry(actions.cart_deltas_publish, actions.publish_cart_deltas),
    Entry(actions.merged_cart_actions, actions.start_merged_actions),
    Entry(actions.merged_cart_messages, actions.start_merged_messages),
    Entry(actions.items_per_cart, actions.start_items_per_cart),
    Entry(actions.cart_activity_windows, actions.start_cart_activity),
    Entry(affinity.cart_item_pairs),
    Entry(affinity.item_affinity_groups),
    Entry(changelog.cart_changelog, changelog.start_cart_changelog),
    Entry(changelog.cart_changelog_merge, changelog.merge_cart_batches),
    Entry(changelog.items_per_cart_changelog, changelog.start_count_changelog),
    Entry(demand.item_demand, demand.start_item_demand),
    Entry(demand.item_demand_history, live=demand.start_demand_history),
    Entry(pricing.cart_totals),
    Entry(pricing.cart_adds_priced),
    Entry(pricing.price_change_exposure),
    Entry(recommendations.cart_recommendations, recommendations.train_recommender),
    Entry(removal_model.cart_removal_model, removal_model.train_removal_model),
    Entry(removals.cart_unbacked_removals, live=removals.start_unbacked_removals),
    Entry(removals.cart_hold_times),
    Entry(removals.cart_quick_undo, removals.start_quick_undos),
    Entry(state.cart_state, state.start_cart_state),
    Entry(state.cart_state_one, state.start_one_cart_state),
    Entry(state.cart_state_from_messages, state.start_cart_state_from_messages),
    Entry(state.cart_multi_sink, state.start_cart_tables),
    Entry(takeover.cart_group_takeover, takeover.start_cart_takeover),
    Entry(audience.active_users_hop, audience.start_active_users),
    Entry(audience.active_users_cumulate, live=audience.start_users_so_far),
    Entry(audience.user_rolling_rate, live=audience.start_rolling_rates),
    Entry(audience.distinct_users_approx, audience.start_user_sketches),
    Entry(browsers.browser_switch_stream, browsers.start_browser_switches),
    Entry(browsers.browser_switch_replay),
    Entry(browsers.browser_switch_rates, live=browsers.start_switch_rates),
    Entry(browsers.browser_runs, live=browsers.start_browser_runs),
    Entry(counts.pageviews_event_tumble, counts.start_event_time_counts),
    Entry(counts.pageviews_floor_count, counts.start_floor_counts),
    Entry(counts.pageviews_proc_tumble, counts.start_tumbling_counts),
    Entry(counts.pageviews_hop_count, counts.start_hopping_counts),
    Entry(counts.pageviews_cumulate_count, counts.start_cumulating_counts),
    Entry(counts.pageviews_cumulate_by_start, counts.start_cumulating_counts_by_start),
    Entry(counts.pageviews_window_rollup, counts.start_minute_rollup),
    Entry(intake.pageviews_window_rows, intake.start_window_rows),
    Entry(intake.pageviews_archive, intake.start_archive),
    Entry(intake.pageviews_dedup, intake.start_dedup),
    Entry(lateness.late_pageviews, lateness.store_late_views),
    Entry(lateness.pageviews_closed_windows, lateness.append_closed_windows),
    Entry(lateness.watermark_delay_sweep),
    Entry(lateness.window_counts_backfill, lateness.backfill_page_counts),
    Entry(lateness.pageviews_time_domains),
    Entry(lateness.arrival_lag_quantiles, live=lateness.start_lag_quantiles),
    Entry(navigation.next_page_model, navigation.train_next_page_model),
    Entry(navigation.page_importance),
    Entry(navigation.page_bounce_rates),
    Entry(popularity.top_urls_per_window, popularity.start_top_pages),
    Entry(popularity.pageview_spikes, popularity.start_spike_alerts),
    Entry(popularity.heavy_urls, popularity.start_heavy_pages),
    Entry(sessions.pageview_sessions, sessions.start_sessions),
    Entry(wall_clock.pageviews_wall_clock_windows, wall_clock.start_wall_clock_counts),
    Entry(frames.frame_census),
    Entry(frames.avro_dead_letters, frames.start_dead_letters),
    Entry(frames.avro_to_json_transcode, frames.start_transcoding),
    Entry(fields.json_field_audit),
    Entry(offsets.topic_resume, offsets.resume_groups),
    Entry(offsets.reader_group_lag),
    Entry(offsets.topic_offset_audit),
    Entry(placement.key_placement_audit),
    Entry(router.topic_router, router.start_router),
    Entry(repartitioning.topic_repartition, repartitioning.repartition_topics),
    Entry(own_tables.own_table_topic, own_tables.start_own_topic),
    Entry(stalls.stream_stalls),
)

CATALOG = {entry.query.__name__: entry for entry in _ENTRIES}
