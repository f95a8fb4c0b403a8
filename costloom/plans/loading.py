"""Full and incremental loads of the cost tables into a store."""

from costloom.errors import VerificationError
from costloom.functions.rules import RULES, CostRules
from costloom.operators import snapshots
from costloom.operators.joins import union_by_name
from costloom.operators.lines import line_problems
from costloom.operators.profiling import require_valid_keys
from costloom.sources.schemas import COST_TABLES
from costloom.sources.store import Draft


def validate_cost_tables(draft: Draft) -> None:
    """Raise if a cost table has a schema mismatch or null or duplicate keys. Writes nothing."""
    require_valid_keys(dict(zip(COST_TABLES, draft.tables(*COST_TABLES))))


def load_cost_tables(draft: Draft, rules: CostRules = RULES) -> None:
    """Run a full load of the five cost tables and list the lines an update would skip in `line_problems`.

    Also loads `pld` and `asp_propagated` if the source has them. If `asp_propagated` is missing, the loaded
    prices are treated as already propagated.
    """
    source_tables = dict(zip(COST_TABLES, draft.tables(*COST_TABLES)))
    source_tables |= {
        name: df
        for name in ("pld", "asp_propagated")
        if (df := draft.table_if_any(name)) is not None
    }
    require_valid_keys(source_tables)
    source_tables.setdefault("asp_propagated", source_tables["asp"])
    with draft.side_by_side() as write:
        for name, df in source_tables.items():
            write(name, df)
        write("line_problems", line_problems(source_tables["pri"], rules))
    source_counts = {name: draft.written[name].count for name in source_tables}
    target_counts = dict(
        union_by_name(
            draft.table(name).selectExpr(f"'{name}' AS name", "count(*)")
            for name in source_tables
        ).collect()
    )
    if target_counts != source_counts:
        raise VerificationError(
            f"the source gave {source_counts} rows, but the written files hold {target_counts}"
        )


def merge_snapshot_changes(draft: Draft) -> None:
    """Merge changes from `pri` into `pri_baseline` and write the change log to `line_changes`."""
    current, baseline = draft.tables("pri", "pri_baseline")
    changes = draft.write("line_changes", snapshots.line_changes(current, baseline))
    draft.write("pri_baseline", snapshots.apply_changes(baseline, changes.rows))
    if not snapshots.have_same_rows(draft.table("pri_baseline"), current):
        raise VerificationError("the merged baseline differs from pri")
