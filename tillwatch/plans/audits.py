"""Data quality and reconciliation reports for the log, the topic and the export."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import audits
from tillwatch.sources.inputs import read_input


def log_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of rows dropped by cleaning and raw rows with each data quality issue.

    A spike in any count reveals a broken client or collector before it distorts the rules.
    """
    return audits.audit_log_quality(read_input(spark, data_dir, "behavior_log"))


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find actions whose duplicates conflict on event type, IP address or device.

    Deduplication keeps only one record, so these rows show where it loses information.
    """
    return audits.find_duplicate_conflicts(read_input(spark, data_dir, "behavior_log"))


def topic_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing offsets and duplicate, malformed, late or early messages per topic partition.

    Shows how reliable the streaming metrics are, and which producer or partition is at fault.
    """
    return audits.audit_topic_delivery(read_input(spark, data_dir, "topic_messages"))


def export_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the warehouse alerts with the serving table.

    Returns one row per missing, extra, stale or duplicate alert. Affected days need republishing.
    """
    alerts = read_input(spark, data_dir, "alert_history")
    return audits.reconcile_export(alerts, read_input(spark, data_dir, "served_alerts"))


def batch_stream_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events found only in the batch partitions or only in the topic, per day and type.

    Both paths should carry the same events, so an unmatched event means data loss on the other path.
    """
    log_lines = read_input(spark, data_dir, "log_lines")
    return audits.reconcile_batch_and_stream(
        log_lines, read_input(spark, data_dir, "topic_messages")
    )
