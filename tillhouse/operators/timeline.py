"""Per-key running totals and lag/lead values that spread skewed keys across tasks.

A plain window sorts all rows of a key in a single task. Here the rows of a skewed key are split into blocks by
day and id range. The window runs within each block, a second window over one summary row per block computes the
carry-over from preceding blocks, and the two are combined. Every other key forms a single block.
"""

from collections.abc import Mapping
from typing import NamedTuple

from tillhouse.functions import range_number
from tillhouse.operators.relations import Relation, SqlModel

# A key counts as skewed if it fills a block. Block size grows with the table so that it fills at most MAX_BLOCKS
# blocks, which bounds the size of the broadcast of block start ids.
BLOCK_ROWS = 20_000
MAX_BLOCKS = 200_000
MAX_RUNS_PER_KEY = 1024
SAMPLES_PER_BLOCK = 32


class WindowMeasure(NamedTuple):
    """A window calculation split into four steps so that it can run block by block.

    Each step is a SQL template. ``{window}`` is a window specification, and ``{position}`` orders rows within a block.
    ``{local}``, ``{summary}`` and ``{carried}`` are the results of the first three steps.
    """

    within_block: str
    block_summary: str
    across_blocks: str
    combined: str
    newest_first: bool


def running_sum(amount: str, newest_first: bool = False) -> WindowMeasure:
    """Build a measure for the cumulative sum of a non-null amount, including the current row."""
    return WindowMeasure(
        within_block=f"sum({amount}) OVER ({{window}} ROWS UNBOUNDED PRECEDING)",
        block_summary=f"sum({amount})",
        across_blocks="sum({summary}) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
        combined="{local} + coalesce({carried}, 0)",
        newest_first=newest_first,
    )


def previous_value(value_expr: str, newest_first: bool = False) -> WindowMeasure:
    """Build a lag measure, which is null on the first row. With ``newest_first``, it gives the next value in time."""
    # Wrap the value in a struct to distinguish a null value from a missing row.
    value_struct = f"named_struct('value', {value_expr})"
    return WindowMeasure(
        within_block=f"lag({value_struct}) OVER ({{window}})",
        block_summary=f"{'min_by' if newest_first else 'max_by'}({value_struct}, {{position}})",
        across_blocks="lag({summary}) OVER ({window})",
        combined="coalesce({local}, {carried}).value",
        newest_first=newest_first,
    )


@SqlModel
def along_timeline(
    rows: Relation,
    key: str,
    day: str,
    row_id: str,
    measures: Mapping[str, WindowMeasure],
    sized_by: Relation | None = None,
    block_rows: int = BLOCK_ROWS,
) -> str:
    """Add one column per measure, partitioned by ``key`` and ordered by ``day``, then ``row_id``.

    These three columns must be non-null, and ``row_id`` must be a unique integer. Skewed keys and their id quantiles
    are estimated from a sample of ``rows`` or, if that is expensive to compute, of a cheaper relation ``sized_by``
    with roughly the same keys and ids. Sampling uses a hash of the id, so every part of the plan sees the same
    blocks. Block boundaries affect only performance, never the result.

    The sample also estimates the table size, and is downsampled if it would yield more than ``MAX_BLOCKS`` blocks.
    Block summaries come from an inner join with the skewed keys, so Spark skips that scan if there are none.
    """
    sized_by = sized_by or rows
    block_keys = f"{key}, _block_day, _block_no"
    block_samples = min(block_rows, SAMPLES_PER_BLOCK)
    base_interval = block_rows // block_samples
    sample_interval = f"SELECT {base_interval} * (count(*) DIV {MAX_BLOCKS * block_samples} + 1) FROM drawn"
    sampled_id = (
        f"IF(pmod(xxhash64({row_id}), ({sample_interval})) = 0, {row_id}, NULL)"
    )

    local_exprs = []
    carry_exprs = []
    output_exprs = []
    for name, measure in measures.items():
        direction = "DESC" if measure.newest_first else "ASC"
        local_window = f"PARTITION BY {block_keys} ORDER BY {day} {direction}, {row_id} {direction}"
        carry_window = (
            f"PARTITION BY {key} ORDER BY _block_day {direction}, _block_no {direction}"
        )
        summary_expr = measure.block_summary.format(position=row_id)
        local_exprs.append(
            f"{measure.within_block.format(window=local_window)} AS {name}"
        )
        carry_exprs.append(
            f"{measure.across_blocks.format(summary=summary_expr, window=carry_window)} AS {name}"
        )
        combined_expr = measure.combined.format(
            local=f"own.{name}", carried=f"carried.{name}"
        )
        output_exprs.append(f"{combined_expr} AS {name}")

    return f"""
        WITH drawn AS (
            SELECT DISTINCT {key}, {row_id}
            FROM {sized_by}
            WHERE {key} IS NOT NULL AND pmod(xxhash64({row_id}), {base_interval}) = 0
        ),
        sampled AS (
            SELECT
                {key},
                sort_array(collect_list(_id)) AS ids,
                least(cardinality(collect_list(_id)) DIV {block_samples} + 1, {MAX_RUNS_PER_KEY}) AS runs
            FROM (SELECT {key}, {sampled_id} AS _id FROM drawn)
            GROUP BY {key}
        ),
        busy_keys AS (
            SELECT {key}, transform(sequence(1, runs - 1), run -> ids[int(run * cardinality(ids) DIV runs)]) AS _starts
            FROM sampled
            WHERE runs > 1
        ),
        blocked AS (
            SELECT /*+ BROADCAST(busy_keys) */
                given.*,
                busy_keys.{key} IS NOT NULL AS _is_busy,
                IF(_starts IS NULL, NULL, {day}) AS _block_day,
                IF(_starts IS NULL, NULL, {range_number(row_id, "_starts", MAX_RUNS_PER_KEY - 1)}) AS _block_no
            FROM {rows} AS given LEFT JOIN busy_keys ON given.{key} = busy_keys.{key}
        ),
        own AS (SELECT *, {", ".join(local_exprs)} FROM blocked),
        carried AS (
            SELECT {block_keys}, {", ".join(carry_exprs)} FROM blocked WHERE _is_busy GROUP BY {block_keys}
        )
        SELECT own.* EXCEPT (_is_busy, _block_day, _block_no, {", ".join(measures)}), {", ".join(output_exprs)}
        FROM own LEFT JOIN carried
            ON own.{key} = carried.{key}
            AND own._block_day = carried._block_day
            AND own._block_no = carried._block_no
    """
