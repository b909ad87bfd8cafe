"""Map each plan to reference SQL for its expected result, or for the columns that are fully specified."""

from rowtide.plans import (
    capture,
    capture_sql,
    changes,
    changes_sql,
    delivery,
    delivery_sql,
    monitoring,
    monitoring_sql,
    offsets,
    offsets_sql,
    schemas,
    schemas_sql,
    streams,
    streams_sql,
    tables,
    tables_sql,
    topic,
    topic_sql,
    upkeep,
    upkeep_sql,
)

EXPECTED_RESULT_QUERIES = {
    capture.capture_to_log: capture_sql.CAPTURED_EVENTS,
    capture.poll_page: capture_sql.FIRST_PAGES,
    capture.source_backlog: capture_sql.SOURCE_BACKLOGS,
    capture.poll_all_pages: capture_sql.PAGE_CURSORS,
    capture.poll_lookback: capture_sql.ROWS_BEHIND_OFFSET,
    capture.bootstrap_snapshot: capture_sql.BOOTSTRAP_EVENTS,
    capture.diff_snapshots: capture_sql.SNAPSHOT_DIFFERENCES,
    capture.capture_transaction_log: capture_sql.COMMITTED_CHANGES,
    capture.capture_audit_table: capture_sql.PAIRED_SHIPMENT_CHANGES,
    capture.encode_row_images: capture_sql.ACCOUNT_IMAGE_FIELDS,
    capture.assign_content_ids: capture_sql.DUPLICATE_CHANGES,
    capture.ingest_events: capture_sql.INGESTED_EVENTS,
    capture.hand_over_outbox: capture_sql.HANDED_OVER_EVENTS,
    capture.dead_letters: capture_sql.DEAD_LETTERS,
    capture.redrive_dead_letters: capture_sql.REDRIVE_OUTCOMES,
    offsets.resolve_offsets: offsets_sql.RESUME_POINTS,
    offsets.upsert_offsets: offsets_sql.MERGED_OFFSETS,
    offsets.recover_offsets: offsets_sql.RECOVERED_OFFSETS,
    offsets.offset_regressions: offsets_sql.OFFSET_REGRESSIONS,
    delivery.capture_and_relay: delivery_sql.SERVICE_DELIVERIES,
    delivery.deliver_filtered_updates: delivery_sql.DELIVERED_UPDATES,
    delivery.serve_continuously: delivery_sql.CONTINUOUS_DELIVERIES,
    delivery.deliver_per_sink: delivery_sql.MESSAGES_PER_SINK,
    delivery.pending_events: delivery_sql.PENDING_OUTBOX_BATCH,
    delivery.relay_outbox: delivery_sql.RELAYED_MESSAGES,
    delivery.relay_by_row_key: delivery_sql.KEYED_MESSAGES,
    delivery.replay_to_sink: delivery_sql.REPLAYED_EVENTS,
    delivery.mark_published: delivery_sql.PUBLISH_MARKS,
    delivery.filter_events: delivery_sql.SETTLING_PAYMENTS,
    delivery.fan_out_events: delivery_sql.ROUTED_EVENTS,
    delivery.sink_progress: delivery_sql.SINK_PROGRESS,
    delivery.plan_retries: delivery_sql.RETRY_DECISIONS,
    delivery.retry_due_deliveries: delivery_sql.DUE_RETRIES,
    delivery.sink_outages: delivery_sql.SINK_OUTAGES,
    delivery.trace_event_latency: delivery_sql.STAGE_LATENCIES,
    delivery.predict_delivery_failure: delivery_sql.HOLDOUT_FIRST_ATTEMPTS,
    topic.consume_topic: topic_sql.MESSAGE_OUTCOMES,
    topic.reconcile_delivery: topic_sql.DELIVERY_DISCREPANCIES,
    topic.find_out_of_order_messages: topic_sql.OUT_OF_ORDER_EVENTS,
    topic.topic_offset_gaps: topic_sql.OFFSET_GAPS,
    changes.classify_changes: changes_sql.CLASSIFIED_CHANGES,
    changes.suppress_noop_changes: changes_sql.EFFECTIVE_CHANGES,
    changes.audit_trail: changes_sql.FIELD_CHANGES,
    changes.net_changes: changes_sql.NET_CHANGES,
    changes.undo_time_range: changes_sql.UNDO_PLAN,
    changes.check_image_chain: changes_sql.BROKEN_IMAGE_CHAINS,
    changes.find_orphan_payments: changes_sql.ORPHAN_PAYMENTS,
    changes.reconcile_source_with_log: changes_sql.SOURCE_DISCREPANCIES,
    tables.rebuild_orders_table: tables_sql.CURRENT_ORDERS,
    tables.replicate_all_tables: tables_sql.MIRRORED_COLUMNS,
    tables.merge_changes_into_snapshot: tables_sql.MERGED_ORDERS,
    tables.state_as_of: tables_sql.PAST_ACCOUNTS,
    tables.account_history: tables_sql.ACCOUNT_VERSIONS,
    tables.daily_state_totals: tables_sql.DAILY_ORDER_TOTALS,
    tables.enrich_orders_as_of: tables_sql.ORDERS_WITH_ACCOUNTS,
    tables.maintain_aggregate: tables_sql.ORDER_TOTALS,
    tables.maintain_join_view: tables_sql.JOINED_VIEW_CHANGES,
    schemas.transform_events: schemas_sql.MASKED_ACCOUNT_EVENTS,
    schemas.migrate_events: schemas_sql.MIGRATED_PAYMENTS,
    schemas.schema_registry: schemas_sql.SCHEMA_VERSIONS,
    schemas.hold_breaking_changes: schemas_sql.COMPATIBILITY_OUTCOMES,
    schemas.field_type_drift: schemas_sql.FIELD_TYPES,
    schemas.detect_column_renames: schemas_sql.RENAME_CANDIDATES,
    upkeep.compact_log: upkeep_sql.COMPACTED_LOG,
    upkeep.roll_over_state: upkeep_sql.ROLLED_OVER_LOG,
    upkeep.archive_and_restore_log: upkeep_sql.LOG_BY_DAY,
    upkeep.approx_seen_events: upkeep_sql.LOGGED_ARRIVALS,
    monitoring.capture_metrics: monitoring_sql.HOURLY_LAGS,
    monitoring.backlog_over_time: monitoring_sql.HOURLY_BACKLOG,
    monitoring.late_arrival_profile: monitoring_sql.LATENESS_PROFILE,
    monitoring.silent_tables: monitoring_sql.CAPTURE_GAPS,
    monitoring.volume_anomalies: monitoring_sql.VOLUME_ANOMALIES,
    monitoring.forecast_change_volume: monitoring_sql.LAST_WEEK_VOLUME,
    streams.capture_stream: streams_sql.STREAMED_ORDERS,
    streams.relay_stream: streams_sql.RELAYED_LOG,
    streams.stream_fan_out: streams_sql.OUTSTANDING_DELIVERIES,
    streams.stream_ingest: streams_sql.INTAKE_DESTINATIONS,
    streams.stream_replica: streams_sql.REPLICATED_ORDERS,
    streams.stream_classify: streams_sql.LINKED_CHANGES,
    streams.stream_history: streams_sql.ROW_VERSIONS,
    streams.stream_debounce: streams_sql.BURSTS,
    streams.stream_aggregate: streams_sql.TIER_TOTALS,
    streams.stream_schema_evolution: streams_sql.WIDENED_PAYMENTS,
    streams.stream_order_documents: streams_sql.ORDER_DOCUMENT_SUMMARIES,
    streams.stream_metrics: streams_sql.SLIDING_METRICS,
    streams.stream_ack_timeouts: streams_sql.ACK_TIMEOUTS,
    streams.stream_transactions: streams_sql.TRANSACTION_OUTCOMES,
}
