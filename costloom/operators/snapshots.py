"""Compare two snapshots of the cost lines. Lines are joined on their unique id, so no join is skewed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costloom.errors import SchemaError
from costloom.functions.money import to_total
from costloom.functions.rules import ASSEMBLY_KEY, SHEET_KEY, IS_WEIGHTED
from costloom.functions.sql import (
    all_not_null,
    identifier,
    matching_labels,
    comma_separated,
    aliased_columns,
    only_if,
)
from costloom.operators.joins import join_lookup, union_by_name
from costloom.operators.ranking import top_k
from costloom.operators.sieves import BloomFilter
from costloom.operators.updates import delete_matched, upsert
from costloom.sources.schemas import get_extras_column_name

# The columns that weighted costing reads or writes; changes to other columns can't explain a cost difference.
COMPARED_COLUMNS = (
    *ASSEMBLY_KEY,
    "pri_part",
    "pri_um",
    "pri_newcostchk",
    "pri_tbprice",
    "pri_perqty",
    "pri_cost",
    "pri_clcost",
    "pri_date",
)

# Lines with adjacent ids were entered together and share most values, so they compress well when co-located.
ID_BLOCK = "pri_nbr div 1024"


def require_same_schema(current: DataFrame, baseline: DataFrame) -> None:
    """Raise `SchemaError` unless both snapshots have the same schema, including undeclared columns."""
    if current.dtypes != baseline.dtypes:
        schema_diff = (
            sorted(set(current.dtypes) ^ set(baseline.dtypes))
            or "the order of their columns"
        )
        raise SchemaError(f"the snapshots' schemas differ in {schema_diff}")


def find_new_or_changed_lines(current: DataFrame, baseline: DataFrame) -> DataFrame:
    """Return weighted lines in `current` that are new or changed since `baseline`. Swap the two to see deletions."""
    lines = current.filter(IS_WEIGHTED).selectExpr("pri_nbr", *COMPARED_COLUMNS)
    return delete_matched(
        lines, baseline.filter(IS_WEIGHTED), ["pri_nbr"], equal=COMPARED_COLUMNS
    )


def get_first_differences(differences: DataFrame, k: int = 200) -> DataFrame:
    """Return the first `k` lines from `find_new_or_changed_lines` in key order, labelled for the report."""
    first_rows = differences.orderBy(*ASSEMBLY_KEY, "pri_nbr").limit(k)
    return first_rows.selectExpr("'TEST_ONLY_Y1_ROW' AS diff_type", "*")


def changed_assemblies(differences: DataFrame) -> DataFrame:
    """Count the lines from `find_new_or_changed_lines` per assembly, including null keys."""
    return differences.groupBy(*ASSEMBLY_KEY).agg(
        *aliased_columns(diff_rows="count(*)")
    )


def get_weighted_lines(pri: DataFrame, assemblies: DataFrame) -> DataFrame:
    """Return the id and `COMPARED_COLUMNS` of all weighted lines in the given assemblies, changed or not."""
    return join_lookup(
        pri.filter(IS_WEIGHTED).selectExpr("pri_nbr", *COMPARED_COLUMNS),
        assemblies,
        ASSEMBLY_KEY,
        "semi",
    )


def profile_assemblies(lines: DataFrame, k: int = 100) -> DataFrame:
    """Return the `k` assemblies with the most lines, with their distinct part count and raw date range."""
    metrics = aliased_columns(
        y1_rows="count(*)",
        distinct_part_count="count(DISTINCT pri_part)",
        min_pri_date="min(pri_date)",
        max_pri_date="max(pri_date)",
    )
    return top_k(
        lines.groupBy(*ASSEMBLY_KEY).agg(*metrics),
        k,
        [F.desc("y1_rows"), *ASSEMBLY_KEY],
    )


def compare_profiles(current: DataFrame, baseline: DataFrame) -> DataFrame:
    """Return row and group statistics for each snapshot's weighted lines, and the number of lines unique to it."""
    has_key = all_not_null(ASSEMBLY_KEY)
    metrics = {
        "y1_rows": "sum(count)",
        "y1_groups": f"count_if({has_key})",
        "largest_group": f"max({only_if(has_key, 'count')})",
    }
    snapshots = {
        "current": current.filter(IS_WEIGHTED),
        "baseline": baseline.filter(IS_WEIGHTED),
    }
    profiles = [
        lines.groupBy(*ASSEMBLY_KEY)
        .count()
        .agg(*aliased_columns(snapshot_name=f"'{name}'", **metrics))
        for name, lines in snapshots.items()
    ]
    # The shared line count is the same for both snapshots, so a single join covers both output rows.
    current_lines, baseline_lines = (
        lines.selectExpr(
            "pri_nbr", f"struct({comma_separated(COMPARED_COLUMNS)}) AS {name}"
        )
        for name, lines in snapshots.items()
    )
    shared_count = current_lines.join(baseline_lines, "pri_nbr").agg(
        *aliased_columns(shared_rows="count_if(current = baseline)")
    )
    profiles.append(
        shared_count.selectExpr(
            "explode(array('current', 'baseline')) AS snapshot_name", "shared_rows"
        )
    )
    merged_metrics = {metric: f"coalesce(max({metric}), 0)" for metric in metrics}
    unmatched_count = f"{merged_metrics['y1_rows']} - max(shared_rows)"
    return (
        union_by_name(profiles)
        .groupBy("snapshot_name")
        .agg(*aliased_columns(**merged_metrics, rows_only_here=unmatched_count))
    )


def line_changes(
    current: DataFrame, baseline: DataFrame, deletions: bool = True
) -> DataFrame:
    """Return every inserted, updated or deleted line, with its `old` and `new` values as structs.

    If `deletions` is false, `current` is treated as a set of upserts rather than a full snapshot.
    """
    require_same_schema(current, baseline)
    value_columns = [name for name in current.columns if name != "pri_nbr"]
    new = current.selectExpr(
        "pri_nbr", f"struct({comma_separated(value_columns)}) AS new"
    )
    old = baseline.selectExpr(
        "pri_nbr", f"struct({comma_separated(value_columns)}) AS old"
    )
    field_paths = {name: identifier(name) for name in value_columns}
    if extras_column := field_paths.pop(get_extras_column_name("pri"), None):
        field_paths |= {
            name: f"{extras_column}.{identifier(name)}"
            for name in current.selectExpr(f"{extras_column}.*").columns
        }
    changed_columns = matching_labels(
        {
            name: f"old.{path} IS DISTINCT FROM new.{path}"
            for name, path in field_paths.items()
        }
    )
    return (
        _join_on_line_id(new, old, deletions)
        .filter("old IS DISTINCT FROM new")
        .selectExpr(
            "pri_nbr",
            "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END AS change_type",
            f"if(old IS NULL OR new IS NULL, NULL, array_join({changed_columns}, ',')) AS changed_columns",
            *(
                f"if(new IS NULL, old.{key}, new.{key}) AS {key}"
                for key in ASSEMBLY_KEY
            ),
            "old",
            "new",
        )
    )


def _join_on_line_id(
    new: DataFrame, old: DataFrame, keep_unmatched_old: bool
) -> DataFrame:
    """Outer join `new` and `old` on `pri_nbr`, partitioning by `ID_BLOCK` to keep adjacent ids co-located."""
    line_window = "OVER (PARTITION BY block, pri_nbr)"
    has_id = "pri_nbr IS NOT NULL"
    combined = (
        union_by_name([new, old])
        .selectExpr("*", f"{ID_BLOCK} AS block")
        .repartition("block")
    )
    with_matches = combined.selectExpr(
        "*",
        f"collect_list({only_if(has_id, 'old')}) {line_window} AS partners",
        f"bool_or({has_id} AND new IS NOT NULL) {line_window} AS renewed",
    )
    filtered = with_matches.filter(
        "new IS NOT NULL OR NOT renewed" if keep_unmatched_old else "new IS NOT NULL"
    )
    return filtered.selectExpr(
        "pri_nbr", "new", "explode_outer(if(new IS NULL, array(old), partners)) AS old"
    )


def apply_changes(lines: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge the output of `line_changes` into a snapshot. The merge is idempotent."""
    flat_changes = changes.select("pri_nbr", "change_type", "new.*")
    candidate_matches, unchanged = BloomFilter(changes.select("pri_nbr")).split(
        lines, ["pri_nbr"]
    )
    return union_by_name(
        [
            unchanged,
            upsert(
                candidate_matches,
                flat_changes,
                ["pri_nbr"],
                deleted="change_type = 'delete'",
            ),
        ]
    )


def have_same_rows(left: DataFrame, right: DataFrame) -> bool:
    """Check whether two tables contain the same rows by comparing row counts and sums of row hashes.

    Unlike a join, this does not shuffle the rows. The false positive probability is about 2 ** -64.
    """
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = (
        f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in left.columns)})"
    )
    signed_hashes = [
        df.selectExpr(f"{sign} AS sign", f"{row_hash} AS hash")
        for sign, df in ((1, left), (-1, right))
    ]
    deltas = union_by_name(signed_hashes).agg(
        *aliased_columns(
            rows="sum(sign)", hashes="sum(sign * cast(hash AS decimal(20,0)))"
        )
    )
    return not any(deltas.first())


def touched_sheets(changes: DataFrame) -> DataFrame:
    """Return the distinct old and new sheet keys from `line_changes`, excluding keys that contain a null."""
    key_structs = ", ".join(
        f"struct({', '.join(f'{side}.{key}' for key in SHEET_KEY)})"
        for side in ("old", "new")
    )
    return changes.selectExpr(f"inline(array({key_structs}))").dropna().distinct()


def attribute_cost_changes(current: DataFrame, baseline: DataFrame) -> DataFrame:
    """Break down the change in each assembly's total line cost by cause."""

    def select_cost_struct(lines: DataFrame, alias: str) -> DataFrame:
        cost_struct = "struct(coalesce(pri_cost, 0) AS cost, pri_tbprice AS price, pri_perqty AS quantity)"
        return lines.filter(all_not_null(ASSEMBLY_KEY)).selectExpr(
            "pri_nbr", *ASSEMBLY_KEY, f"{cost_struct} AS {alias}"
        )

    cause = """CASE WHEN old IS NULL THEN 'added_cost'
                    WHEN new IS NULL THEN 'removed_cost'
                    WHEN old.price IS DISTINCT FROM new.price THEN 'price_change'
                    WHEN old.quantity IS DISTINCT FROM new.quantity THEN 'quantity_change'
                    ELSE 'other_change' END"""
    cost_deltas = (
        select_cost_struct(current, "new")
        .join(select_cost_struct(baseline, "old"), ["pri_nbr", *ASSEMBLY_KEY], "full")
        .selectExpr(
            *ASSEMBLY_KEY,
            f"{cause} AS cause",
            "coalesce(new.cost, 0) - coalesce(old.cost, 0) AS move",
        )
        .filter("move <> 0")
    )
    delta_by_cause = {
        "added_cost": "move",
        "removed_cost": "-move",
        "price_change": "move",
        "quantity_change": "move",
        "other_change": "move",
    }
    sum_exprs = {
        name: to_total(f"sum(if(cause = '{name}', {delta}, 0))")
        for name, delta in delta_by_cause.items()
    }
    totals = cost_deltas.groupBy(*ASSEMBLY_KEY).agg(
        *aliased_columns(**sum_exprs, total_change=to_total("sum(move)"))
    )
    return totals.filter(" OR ".join(f"{name} <> 0" for name in sum_exprs))
