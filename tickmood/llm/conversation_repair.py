"""Detect faults in chat conversations and repair their role order at minimum edit cost.

Conversations are processed in segments (the ``stretch`` column) with a bounded number of turns. Nearly all fit in
one segment and need one shuffle. Longer ones are numbered by a range sort, their segments are parsed in parallel,
and the parse cells are combined by tree reduction. For these, only the audit string (one letter per turn) is ever
materialised in full.
"""

from __future__ import annotations

import hashlib
import itertools
import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    expr,
    flatten,
    get,
    inline_outer,
    isnotnull,
    isnull,
    lag,
    left,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    replace,
    right,
    rtrim,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
    zip_with,
)

from tickmood.llm.repair_grammar import (
    VALID_TRANSITIONS,
    OTHER_ROLE,
    UNUSABLE,
    EditCosts,
    RepairParser,
    min_cost_repair,
)
from tickmood.operators.lookup import lookup
from tickmood.operators.ordering import running_count, with_running_aggregates
from tickmood.workspace import checkpoint_dataframe

FAULTS = ["blank", "duplicate", "truncated"]
_WHITE_SPACE = " \t\n\x0b\x0c\r"
_SORT_COLUMNS = ["turn", "role", "text"]
_REPAIR_PLAN_TYPE = pa.struct({"cost": pa.int64(), "audit": pa.string()})


@dataclass(frozen=True)
class RepairResult:
    """Segments with their faults and edits, split into ``short`` conversations and ``long`` ones, if any."""

    short: DataFrame
    long: DataFrame | None

    @property
    def stretches(self) -> DataFrame:
        """The segments of both short and long conversations."""
        return self.short if self.long is None else self.short.unionByName(self.long)

    @property
    def report(self) -> DataFrame:
        """One row per ``conv_id`` with its fault counts and the ``cost`` and ``audit`` of its repair.

        ``gaps`` counts missing turn numbers between the minimum and maximum, and ``illegal`` counts invalid role
        transitions between adjacent turns. The other columns count turns by their first matching fault.
        """
        return _build_report(self.stretches)

    @property
    def digested_report(self) -> DataFrame:
        """The :attr:`report` plus ``repaired_sha256``, the hash of the newline-joined ``role:text`` lines.

        Short conversations are hashed where they are parsed, so their text is shuffled and parsed only once.
        """
        short_report = _build_report(
            self.short, sha2(_transcript(), 256).alias("repaired_sha256")
        )
        if self.long is None:
            return short_report
        first_segments = self.long.where("stretch = 0").drop("rows")
        return short_report.unionByName(
            _build_report(
                first_segments.join(_compute_digests(self.long), "conversation"),
                "repaired_sha256",
            )
        )

    @property
    def turns(self) -> DataFrame:
        """The repaired turns: ``conv_id``, zero-based ``position``, ``role``, ``text`` and the ``edit`` code.

        ``turn`` is the original turn number. Inserted turns have a null ``turn`` and empty text.
        """
        exploded = self.stretches.select(
            "conversation.conv_id", inline_outer(_repaired_turns())
        )
        return exploded.where(isnotnull("position"))


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), stretch_turns: int = 256
) -> RepairResult:
    """Validate and repair conversations given as rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns are sorted by number (nulls first), then by role and text. A turn's fault is the first match among ``blank``
    (only ASCII whitespace), ``duplicate`` (same role and text as an earlier turn, including repeated rows) and
    ``truncated`` (doesn't end in ``.``, ``!`` or ``?``). Blank and duplicate turns are always deleted. Roles are
    identified by their first letter. A repaired conversation is either empty, or an optional system turn followed
    by user/assistant pairs.

    A null role or text becomes a single space, and rows with a null ``conv_id`` form one conversation. Other columns
    are ignored, and empty input gives empty output. A task holds the full text of ``stretch_turns`` turns at a time;
    this setting does not affect the result.
    """
    if stretch_turns < 2:
        raise ValueError("stretch_turns must be at least 2")
    normalized = turns.select(
        struct(col("conv_id").cast("long").alias("conv_id")).alias("conversation"),
        col("turn").cast("long"),
        *(
            coalesce(col(name).cast("string"), lit(" ")).alias(name)
            for name in ("role", "text")
        ),
    )
    long_counts = checkpoint_dataframe(
        normalized.groupBy("conversation").count().where(col("count") > stretch_turns)
    )
    with_counts, (max_turns,) = (
        lookup(normalized, long_counts, ["conversation"]),
        long_counts.agg(F.max("count")).first(),
    )
    long_segments = (
        _repair_long_conversations(
            with_counts.where(isnotnull("count")), costs, stretch_turns, max_turns
        )
        if max_turns
        else None
    )
    return RepairResult(
        _repair_short_conversations(with_counts.where(isnull("count")), costs),
        long_segments,
    )


def _build_report(segments: DataFrame, *extra_columns: Column | str) -> DataFrame:
    gaps = coalesce(expr("last_turn - first_turn + 1 - n_numbers"), lit(0)).alias(
        "gaps"
    )
    columns = ["conversation.conv_id", gaps, *FAULTS, "illegal", "cost", "audit"]
    return segments.where("stretch = 0").select(*columns, *extra_columns)


def _repaired_turns() -> Column:
    """Return the array of a segment's turns after applying its edits."""

    def build_turn(step: Column, index: Column) -> Column:
        position = col("n_before") + index
        original = when(step["edit"] != "I", step["row"])
        # A valid conversation ends with an assistant turn, so the distance from the end determines the role.
        expected_role = when(
            (col("n_repaired") - position) % 2 == 1, "assistant"
        ).otherwise("user")
        return struct(
            position.alias("position"),
            original["turn"].alias("turn"),
            when(step["edit"] == "K", original["role"])
            .otherwise(expected_role)
            .alias("role"),
            coalesce(original["text"], lit("")).alias("text"),
            step["edit"].alias("edit"),
        )

    edits_by_row = regexp_extract_all("edits", lit("I*[DKR]|I+"), 0)
    steps = flatten(zip_with(edits_by_row, "rows", _expand_edits))
    return transform(F.filter(steps, lambda step: step["edit"] != "D"), build_turn)


def _transcript() -> Column:
    """Serialize a segment's repaired turns to bytes for hashing."""

    def format_line(turn: Column) -> Column:
        return concat(
            when(turn["position"] > 0, "\n").otherwise(""),
            turn["role"],
            lit(":"),
            turn["text"],
        )

    return array_join(transform(_repaired_turns(), format_line), "").cast("binary")


def _compute_digests(segments: DataFrame) -> DataFrame:
    """Hash long conversations. Hashing is sequential, so each streams through one task without being fully loaded."""

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (
            part
            for batch in batches
            for part in zip(batch["conv_id"].to_pylist(), batch["part"])
        )
        digests = (
            (conv_id, _sha256(group))
            for conv_id, group in itertools.groupby(parts, lambda part: part[0])
        )
        while chunk := list(itertools.islice(digests, 10_000)):
            yield pa.record_batch(
                list(zip(*chunk)),
                pa.schema({"conv_id": pa.int64(), "repaired_sha256": pa.string()}),
            )

    parts = segments.select(
        "conversation.conv_id", "stretch", _transcript().alias("part")
    )
    sorted_parts = parts.repartition("conv_id").sortWithinPartitions(
        "conv_id", "stretch"
    )
    digests = sorted_parts.mapInArrow(
        hash_partition, "conv_id long, repaired_sha256 string"
    )
    return digests.select(struct("conv_id").alias("conversation"), "repaired_sha256")


def _sha256(parts: Iterator[tuple[int, pa.BinaryScalar]]) -> str:
    digest = hashlib.sha256()
    for _, part in parts:
        digest.update(part.as_py())
    return digest.hexdigest()


def _expand_edits(edits: Column, row: Column) -> Column:
    return transform(
        split(edits, ""), lambda edit: struct(edit.alias("edit"), row.alias("row"))
    )


def _count_retained_turns(edits: str) -> Column:
    return length(replace(edits, lit("D"))).cast("long")


def _is_invalid_transition(role: Column, next_role: Column) -> Column:
    return ~concat(left(role, lit(1)), left(next_role, lit(1))).isin(VALID_TRANSITIONS)


def _count_matching(items: Column | str, predicate: Callable[..., Column]) -> Column:
    return size(F.filter(items, predicate)).cast("long")


def _build_segments(turns: DataFrame) -> DataFrame:
    """Group turns by segment and validate them. Rows flagged ``seen`` are known duplicates of an earlier turn."""

    def detect_fault(row: Column, index: Column) -> Column:
        last_char = right(rtrim(row["text"], lit(_WHITE_SPACE)), lit(1))
        is_duplicate = row["seen"] | (
            array_position("said", col("said")[index]) <= index
        )
        return (
            when(last_char == "", "blank")
            .when(is_duplicate, "duplicate")
            .when(~last_char.isin(*".!?"), "truncated")
        )

    def classify_turn(row: Column, fault: Column) -> Column:
        initial = left(row["role"], lit(1))
        role_code = when(initial.isin(*"sua"), initial).otherwise(OTHER_ROLE)
        return (
            when(fault.isNull(), role_code)
            .when(fault == "truncated", upper(role_code))
            .otherwise(UNUSABLE)
        )

    def count_faults(name: str) -> Column:
        return _count_matching("faults", lambda fault: fault == name).alias(name)

    sorted_rows = sort_array(collect_list(struct(*_SORT_COLUMNS, "seen")))
    grouped = turns.groupBy("conversation", "stretch").agg(sorted_rows.alias("rows"))
    with_dedup_keys = grouped.withColumn("said", arrays_zip("rows.role", "rows.text"))
    return with_dedup_keys.withColumn("faults", transform("rows", detect_fault)).select(
        "conversation",
        "stretch",
        "rows",
        array_join(zip_with("rows", "faults", classify_turn), "").alias("kinds"),
        *map(count_faults, FAULTS),
        _count_matching(
            "rows",
            lambda row, index: _is_invalid_transition(
                get("rows", index - 1)["role"], row["role"]
            ),
        ).alias("illegal"),
        _count_matching(array_distinct("rows.turn"), isnotnull).alias("n_numbers"),
        array_min("rows.turn").alias("first_turn"),
        array_max("rows.turn").alias("last_turn"),
    )


def _with_parser(
    costs: EditCosts,
    func: Callable[[RepairParser, object], object],
    return_type: pa.DataType,
) -> Callable:
    """Build an Arrow UDF that applies ``func`` to each value, reusing one parser per task."""

    @arrow_udf("string" if return_type == pa.string() else "cost long, audit string")
    def apply_parser(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        parser = RepairParser(costs)
        return (
            pa.array([func(parser, value) for value in batch.to_pylist()], return_type)
            for batch in batches
        )

    return apply_parser


def _repair_short_conversations(turns: DataFrame, costs: EditCosts) -> DataFrame:
    segments = _build_segments(
        turns.withColumns({"stretch": lit(0).cast("long"), "seen": lit(False)})
    )
    plan_udf = _with_parser(
        costs,
        lambda parser, kinds: min_cost_repair(parser.parse(kinds)),
        _REPAIR_PLAN_TYPE,
    )
    with_plans = segments.withColumn("choice", plan_udf("kinds")).select(
        *segments.columns, "choice.*"
    )
    return with_plans.withColumns(
        {
            "edits": col("audit"),
            "n_before": lit(0),
            "n_repaired": _count_retained_turns("audit"),
        }
    )


def _repair_long_conversations(
    turns: DataFrame, costs: EditCosts, segment_size: int, max_turns: int
) -> DataFrame:
    segments = checkpoint_dataframe(
        _build_segments(_assign_segments(turns, segment_size))
    )
    plans = _select_repair_plans(
        segments, costs, segment_size, -(-max_turns // segment_size)
    )
    edits_by_segment = regexp_extract_all(
        "audit", lit(f"(?:I*+[DKR]){{1,{segment_size}}}+(?:I+$)?"), 0
    )
    edits = plans.select(
        "conversation", posexplode(edits_by_segment).alias("stretch", "edits")
    )

    conversation_window = Window.partitionBy("conversation")
    ordered_window = conversation_window.orderBy("stretch")
    with_boundary_roles = segments.withColumns(
        {"opening": col("rows")[0]["role"], "closing": element_at("rows", -1)["role"]}
    )
    cross_segment_columns = {
        "illegal": col("illegal")
        + _indicator(
            _is_invalid_transition(lag("closing").over(ordered_window), col("opening"))
        ),
        "n_numbers": col("n_numbers")
        - _indicator(lag("last_turn").over(ordered_window) == col("first_turn")),
        "n_before": F.sum(_count_retained_turns("edits")).over(ordered_window)
        - _count_retained_turns("edits"),
    }
    totals = {
        **{
            name: F.sum(name).over(conversation_window)
            for name in [*FAULTS, "illegal", "n_numbers"]
        },
        "first_turn": F.min("first_turn").over(conversation_window),
        "last_turn": F.max("last_turn").over(conversation_window),
        "n_repaired": F.sum(_count_retained_turns("edits")).over(conversation_window),
    }
    join_keys = ["conversation", "stretch"]
    summaries = (
        with_boundary_roles.drop("rows")
        .join(edits, join_keys)
        .withColumns(cross_segment_columns)
        .withColumns(totals)
        .drop("opening", "closing")
    )
    first_segment_plans = plans.withColumn("stretch", lit(0).cast("long"))
    return (
        segments.select(*join_keys, "rows")
        .join(summaries, join_keys)
        .join(first_segment_plans, join_keys, "left")
    )


def _indicator(condition: Column) -> Column:
    return when(condition, 1).otherwise(0)


def _assign_segments(turns: DataFrame, segment_size: int) -> DataFrame:
    """Assign each row a segment and flag duplicates as ``seen``. Even identical rows are spread across tasks."""
    with_ids = checkpoint_dataframe(
        turns.withColumn("copy", monotonically_increasing_id())
    )
    numbered = with_running_aggregates(
        with_ids, ["conversation"], [*_SORT_COLUMNS, "copy"], place=running_count()
    )
    first_occurrences = numbered.groupBy("conversation", "role", "text").agg(
        F.min("place").alias("place")
    )
    unseen = first_occurrences.select("conversation", "place", lit(False).alias("seen"))
    flagged = numbered.join(unseen, ["conversation", "place"], "left").fillna(
        True, "seen"
    )
    return flagged.withColumn("stretch", expr(f"(place - 1) DIV {segment_size}"))


def _select_repair_plans(
    segments: DataFrame, costs: EditCosts, fan_in: int, n_spans: int
) -> DataFrame:
    """Compute each conversation's ``cost`` and ``audit`` by tree-reducing parse cells, ``fan_in`` at a time."""
    parse_udf = _with_parser(
        costs, lambda parser, kinds: json.dumps(parser.parse(kinds)), pa.string()
    )
    combine_udf = _with_parser(
        costs,
        lambda parser, cells: json.dumps(parser.combine([*map(json.loads, cells)])),
        pa.string(),
    )
    plan_udf = _with_parser(
        costs,
        lambda parser, cell: tuple(min_cost_repair(json.loads(cell))),
        _REPAIR_PLAN_TYPE,
    )
    spans = segments.select(
        "conversation", col("stretch").alias("span"), parse_udf("kinds").alias("cell")
    )
    while n_spans > 1:
        grouped_spans = spans.groupBy(
            "conversation", expr(f"span DIV {fan_in}").alias("wider")
        )
        cells = grouped_spans.agg(
            sort_array(collect_list(struct("span", "cell")))["cell"].alias("cells")
        )
        spans = cells.select(
            "conversation",
            col("wider").alias("span"),
            combine_udf("cells").alias("cell"),
        )
        n_spans = -(-n_spans // fan_in)
    return checkpoint_dataframe(
        spans.withColumn("choice", plan_udf("cell")).select("conversation", "choice.*")
    )
