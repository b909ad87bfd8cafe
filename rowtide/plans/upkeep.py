"""Change log maintenance plans: compaction, archiving, sampling and sketches."""

from pyspark.sql import DataFrame, SparkSession

from rowtide.jobs.archive import LogArchive, verify_restored
from rowtide.model import ROW_KEY_COLUMNS
from rowtide.operators import outbox, sketches
from rowtide.plans.shop import CAPTURE_END, LAST_WEEK_START, MAIN_SINK, Shop, clock
from rowtide.service import Service, ServiceConfig
from rowtide.sinks.folder import FolderSink
from rowtide.storage.tables import save_table
from rowtide.storage.workspace import new_temp_path


def compact_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log without events delivered and superseded before the last week, with each row's retention reason."""
    compacted = save_table(
        outbox.compact(Shop(spark, data_dir).log(), LAST_WEEK_START),
        new_temp_path(spark, "compacted"),
    )
    return compacted.select("id", "event_id", "table_name", "operation", "kept_because")


def roll_over_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move the service to a new state directory, dropping superseded events that the main sink has acknowledged."""
    shop = Shop(spark, data_dir)
    base_dir = new_temp_path(spark, "roll-over")
    config = ServiceConfig(
        "postgres",
        {},
        f"{base_dir}/old",
        {MAIN_SINK: FolderSink(spark, f"{base_dir}/topic")},
    )
    service = Service(spark, config, shop.log(), shop.offsets(), clock)
    service.log.marks(MAIN_SINK).add(
        outbox.build_publish_marks(shop.log(), shop.attempts(), MAIN_SINK)
    )
    log = service.roll_over(f"{base_dir}/new", horizon=CAPTURE_END)
    return log.stored().select(
        "id", "event_id", *ROW_KEY_COLUMNS, "operation", "published", "published_at"
    )


def archive_and_restore_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the log as JSON files, restore it, verify it against the original and return daily statistics."""
    log = Shop(spark, data_dir).log()
    archive = LogArchive(spark, new_temp_path(spark, "archive"))
    fingerprint = archive.export(log)
    return verify_restored(log, archive.restore(), fingerprint).drop("checksum")


def sample_key_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full history of a 10% sample of row keys as a small log for debugging replays."""
    sample = save_table(
        sketches.sample_histories(Shop(spark, data_dir).log(), 0.1),
        new_temp_path(spark, "sample"),
    )
    return sketches.with_history_length(sample).select(
        "id", *ROW_KEY_COLUMNS, "operation", "source_timestamp", "key_events"
    )


def approx_seen_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a Bloom filter of the log's event IDs and use it to check incoming IDs for duplicates."""
    shop = Shop(spark, data_dir)
    log = shop.log()
    bloom_filter = sketches.EventIdBloomFilter(
        save_table(
            sketches.EventIdBloomFilter.of(log).blocks, new_temp_path(spark, "seen-ids")
        )
    )
    return sketches.flag_logged_event_ids(shop.envelopes(), bloom_filter, log)
