"""Live state and change logs of web form fields, from a stream of keystroke events.

The latest values use streaming aggregations, which pre-aggregate hot sessions before the shuffle.
The change logs need each event's predecessor; they use distributed prefix scans per batch, because
a stateful function would route all of a session's events through a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from millrace.functions.numbers import parse_number
from millrace.functions.text import remaining_length, warning_level
from millrace.operators.ordering import RunningAggregate, running_max, prefix_scan
from millrace.plans.lineage import checkpoint
from millrace.plans.skew import join_lookup
from millrace.sinks.batch_log import BatchLog
from millrace.sinks.keyed_table import DELETED, KeyedTable, build_pushdown_filter
from millrace.streaming.job import (
    StreamJob,
    foreach_batch_idempotent,
    create_upsert_job,
)

NUMBER_FIELDS = ("a", "b", "c")

_FIELD_KEYS = ("session_id", "field_name")
_EVENT_COLUMNS = ("session_id", "seq", "field_name", "field_value")
_EVENT_SCHEMA = "session_id bigint, seq bigint, field_name string, field_value string"
_EDIT_SQL = "struct(seq, field_value)"
_IS_CHANGE_SQL = "(previous IS NULL OR NOT field_value <=> previous.field_value)"


def latest_messages(edits: DataFrame, output: str) -> StreamJob:
    """Maintain each session's latest message, with its remaining length and warning level."""
    by_session = edits.filter("field_name = 'message'").groupBy("session_id")
    messages_df = (
        by_session.agg(expr(f"max({_EDIT_SQL}) AS edit"))
        .select("session_id", "edit.*")
        .withColumn("remaining", remaining_length("field_value"))
        .withColumn("band", warning_level("remaining"))
    )
    return create_upsert_job(messages_df, ["session_id"], output)


def discriminants(edits: DataFrame, output: str) -> StreamJob:
    """Maintain ``b*b - 4*a*c`` for each session's three numeric fields, and flag invalid input."""
    latest_exprs = (
        expr(f"max(if(field_name = '{n}', {_EDIT_SQL}, NULL)) AS {n}")
        for n in NUMBER_FIELDS
    )
    discriminants_df = (
        edits.filter(col("field_name").isin(*NUMBER_FIELDS))
        .groupBy("session_id")
        .agg(*latest_exprs)
        .withColumns(
            {name: parse_number(f"{name}.field_value") for name in NUMBER_FIELDS}
        )
        .withColumn("delta", expr("b * b - 4 * a * c"))
        .withColumn("has_error", expr("isnan(a) OR isnan(b) OR isnan(c)"))
    )
    return create_upsert_job(discriminants_df, ["session_id"], output)


def corrected_changes(edits: DataFrame, output: str) -> StreamJob:
    """Maintain a log of field value changes, correcting it when late events arrive.

    A late event may be a change itself, and may alter whether the next event counts as one, so
    the full event history is stored. It is read only for sessions that have a late event; in-order
    events need only the latest event of their field.
    """
    event_log = BatchLog(edits.sparkSession, f"{output}/events", _EVENT_SCHEMA)
    keys = ["session_id", "seq"]
    changes_table = KeyedTable(
        edits.sparkSession, f"{output}/result", _EVENT_SCHEMA, keys
    )
    latest_table = KeyedTable(
        edits.sparkSession, f"{output}/newest", _EVENT_SCHEMA, _FIELD_KEYS
    )

    def upsert_changes(batch_df: DataFrame, batch_id: int) -> None:
        new_df = event_log.append(batch_df.sortWithinPartitions("session_id"), batch_id)
        state_df = latest_table.read(matching=new_df.select(*_FIELD_KEYS))
        summary_df = checkpoint(_summarize_fields(new_df, state_df))
        # If a batch is retried after its latest events were saved, all its fields count as late.
        late_df = summary_df.filter("earliest <= last.seq")
        prior_df = (
            summary_df.filter("earliest > last.seq")
            .select(*_FIELD_KEYS, "last.*")
            .select(*_EVENT_COLUMNS)
        )
        if not late_df.isEmpty():
            history_df = event_log.read(before=batch_id).filter(
                build_pushdown_filter(late_df, "session_id")
            )
            prior_df = prior_df.union(history_df)
        combined_df = _union_with_new_flag(new_df, prior_df)
        earliest_df = summary_df.select(*_FIELD_KEYS, "earliest")
        # Deduplicate events, and keep only the last of those that precede the earliest new event.
        deduplicated_df = (
            join_lookup(combined_df, earliest_df, _FIELD_KEYS)
            .groupBy(*_FIELD_KEYS, expr("if(seq >= earliest, seq, NULL) AS slot"))
            .agg(expr(f"max({_EDIT_SQL}) AS edit"), expr("bool_and(is_new) AS is_new"))
            .select(*_FIELD_KEYS, "edit.*", "is_new")
        )
        previous_agg = _build_previous_edit_aggregate(
            "struct(seq, field_value, is_new)"
        )
        with_previous_df = prefix_scan(
            deduplicated_df,
            ["seq"],
            _FIELD_KEYS,
            running=previous_agg,
            sized_by=combined_df,
        )
        affected_df = with_previous_df.filter(
            f"if(is_new, {_IS_CHANGE_SQL}, previous.is_new)"
        )
        latest_table.upsert(summary_df.select(*_FIELD_KEYS, "newest.*"))
        changes_table.upsert(
            affected_df.selectExpr(
                *_EVENT_COLUMNS, f"NOT {_IS_CHANGE_SQL} AS {DELETED}"
            ),
            batch_id,
        )

    writer = foreach_batch_idempotent(
        edits.select(*_EVENT_COLUMNS), "append", output, changes_table, upsert_changes
    )
    return StreamJob([writer], changes_table.read)


def changes_as_they_arrive(edits: DataFrame, output: str) -> StreamJob:
    """Write each change once to an append-only log, dropping out-of-order events.

    Batches must arrive in ``received_at`` order. Among earlier arrivals, the one with the highest
    ``seq`` determines whether an event is stale and, if it is not, serves as its predecessor.
    """
    change_log = BatchLog(edits.sparkSession, f"{output}/result", _EVENT_SCHEMA)
    latest_table = KeyedTable(
        edits.sparkSession, f"{output}/newest", _EVENT_SCHEMA, _FIELD_KEYS
    )

    def append_changes(batch_df: DataFrame, batch_id: int) -> None:
        # Events from the stored state have a null arrival time, so they sort first.
        state_df = latest_table.read(matching=batch_df.select(*_FIELD_KEYS))
        combined_df = batch_df.unionByName(state_df, allowMissingColumns=True)
        order_by = ["received_at", "seq"]
        previous_agg = _build_previous_edit_aggregate(_EDIT_SQL)
        with_previous_df = prefix_scan(
            combined_df,
            order_by,
            _FIELD_KEYS,
            running=previous_agg,
            copies="drop",
            sized_by=batch_df,
        )
        in_order_df = with_previous_df.filter(
            "received_at IS NOT NULL AND (seq <= previous.seq) IS NOT TRUE"
        )
        change_log.append(
            in_order_df.filter(_IS_CHANGE_SQL).select(*_EVENT_COLUMNS), batch_id
        )
        latest_df = combined_df.groupBy(*_FIELD_KEYS).agg(
            expr(f"max({_EDIT_SQL}) AS edit")
        )
        latest_table.upsert(latest_df.select(*_FIELD_KEYS, "edit.*"), batch_id)

    writer = foreach_batch_idempotent(
        edits, "append", output, latest_table, append_changes
    )
    return StreamJob([writer], change_log.read)


def _union_with_new_flag(new_df: DataFrame, old_df: DataFrame) -> DataFrame:
    return new_df.selectExpr("*", "true AS is_new").unionByName(
        old_df.selectExpr("*", "false AS is_new")
    )


def _summarize_fields(new_df: DataFrame, state_df: DataFrame) -> DataFrame:
    """Return each field's ``earliest`` new seq, ``last`` stored edit and overall ``newest`` edit."""
    by_field = _union_with_new_flag(new_df, state_df).groupBy(*_FIELD_KEYS)
    return by_field.agg(
        expr("min(if(is_new, seq, NULL)) AS earliest"),
        expr(f"max(if(is_new, NULL, {_EDIT_SQL})) AS last"),
        expr(f"max({_EDIT_SQL}) AS newest"),
    )


def _build_previous_edit_aggregate(edit_sql: str) -> dict[str, RunningAggregate]:
    return {"previous": running_max(expr(edit_sql), include_current=False)}
