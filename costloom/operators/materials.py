"""The material dependency graph: A depends on B if a line of A has B's material number as its name.

Both traversals maintain a table of paths. A path starts at `material` and spans `steps` edges. An open path
leads to another material, `input`. A terminal path has a null `input`, and `origin` may identify its endpoint.
Each iteration extends every open path using its input's paths, and skips over inputs with only one open
path (pointer jumping), so a chain of n materials takes about log2(n) iterations. The table size is bounded
by the number of edges plus one row per material.
"""

from pyspark.sql import DataFrame

from costloom.functions.rules import MATERIAL_COLUMN
from costloom.functions.sql import aliased_columns, only_if
from costloom.operators.joins import join_lookup, union_by_name
from costloom.operators.sieves import BloomFilter
from costloom.sources.workspace import materialize

# Exceeds any acyclic path length. Paths through a cycle are capped at this length to avoid overflow.
_ENDLESS = 2**60


def get_distinct_materials(pri: DataFrame) -> DataFrame:
    """Return the distinct non-null material numbers."""
    return pri.select(MATERIAL_COLUMN).dropna().distinct()


def get_material_dependencies(pri: DataFrame, materials: DataFrame) -> DataFrame:
    """Return the distinct (`material`, `input`) dependency edges whose input is in `materials`."""
    candidate_edges = pri.selectExpr(
        f"{MATERIAL_COLUMN} AS material", "pri_part AS input"
    ).dropna()
    return join_lookup(
        BloomFilter(materials).passing(candidate_edges, ["input"]),
        materials.toDF("input"),
        ["input"],
        "semi",
    ).distinct()


def material_levels(pri: DataFrame, materials: DataFrame | None = None) -> DataFrame:
    """Compute each material's `direct_inputs` count and `cost_level`, the length of its longest dependency chain.

    The level is null for a material that is part of a cycle or depends on one. `materials` defaults to the
    materials that have cost lines.
    """
    materials = materialize(
        get_distinct_materials(pri if materials is None else materials)
    ).rows
    edges = materialize(get_material_dependencies(pri, materials)).rows
    # Paths to leaf inputs terminate immediately, which keeps the many leaf materials out of the iterations.
    non_leaf_materials = edges.selectExpr(
        "material AS input", "material AS open_input"
    ).distinct()
    initial_paths = join_lookup(edges, non_leaf_materials, ["input"]).selectExpr(
        "material",
        "open_input AS input",
        "1L AS steps",
        "cast(NULL AS string) AS origin",
    )
    # While any material that reaches no cycle is still open, the lowest-level one closes in the next iteration.
    paths = _traverse_paths(initial_paths, best="max", progress="closed")
    combined_df = union_by_name(
        [
            materials,
            edges.selectExpr(f"material AS {MATERIAL_COLUMN}", "true AS direct"),
            paths.selectExpr(
                f"material AS {MATERIAL_COLUMN}", "input IS NOT NULL AS open", "steps"
            ),
        ]
    )
    aggregations = aliased_columns(
        direct_inputs="count(direct)",
        cost_level=only_if("count_if(open) = 0", "coalesce(max(steps), 0)"),
    )
    return combined_df.groupBy(MATERIAL_COLUMN).agg(*aggregations)


def dependent_materials(pri: DataFrame, origins: DataFrame) -> DataFrame:
    """Return `origins` and their transitive dependents, with the nearest `origin` and its distance in `hops`.

    Ties are broken by the smallest origin.
    """
    terminal_paths = origins.selectExpr(
        f"{MATERIAL_COLUMN} AS material", "0L AS steps", f"{MATERIAL_COLUMN} AS origin"
    ).distinct()
    edges = get_material_dependencies(
        pri, materialize(get_distinct_materials(pri)).rows
    )
    initial_paths = materialize(
        union_by_name([edges.selectExpr("*", "1L AS steps"), terminal_paths])
    ).rows
    paths = _traverse_paths(initial_paths, best="min", progress="improved")
    return paths.filter("input IS NULL").selectExpr(
        f"material AS {MATERIAL_COLUMN}", "steps AS hops", "origin"
    )


def _traverse_paths(paths: DataFrame, best: str, progress: str) -> DataFrame:
    """Extend paths until none are open or an iteration produces no row with the `progress` flag set."""
    while True:
        materialized = materialize(
            _extend_paths(paths, best),
            open="count(input)",
            progress=f"count_if({progress})",
        )
        paths = materialized.rows.drop("closed", "improved")
        if not (materialized.tallies["open"] and materialized.tallies["progress"]):
            return paths


def _extend_paths(paths: DataFrame, best: str) -> DataFrame:
    """Run one traversal iteration, merging parallel paths with the `best` aggregate (`min` or `max`).

    `closed` flags a terminal path reached through an input with no open paths. `improved` flags a terminal
    path that is new or better than in the previous iteration.
    """
    input_summaries = paths.groupBy(*aliased_columns(via="material")).agg(
        *aliased_columns(
            ways="count(input)",
            onward=f"max({only_if('input IS NOT NULL', 'struct(input, steps)')})",
            ending=f"max({only_if('input IS NULL', 'struct(steps, origin)')})",
        )
    )
    extensions = f"""inline(array(
        struct(ways > 0 AS exists, if(ways = 1, onward.input, via) AS input,
               least(steps + if(ways = 1, onward.steps, 0), {_ENDLESS}) AS steps,
               cast(NULL AS string) AS origin, false AS closed),
        struct(ending IS NOT NULL AS exists, cast(NULL AS string) AS input,
               least(steps + ending.steps, {_ENDLESS}) AS steps,
               ending.origin AS origin, ways = 0 AS closed)))"""
    open_paths = paths.filter("input IS NOT NULL").selectExpr(
        "material", "input AS via", "steps"
    )
    extended_paths = (
        join_lookup(open_paths, input_summaries, ["via"], "inner")
        .selectExpr("material", extensions)
        .filter("exists")
    )
    aggregations = aliased_columns(
        path=f"{best}(struct(steps, origin))",
        before=f"{best}({only_if('exists IS NULL', 'struct(steps, origin)')})",
        closed="count_if(closed) > 0",
    )
    return (
        union_by_name([extended_paths, paths.filter("input IS NULL")])
        .groupBy("material", "input")
        .agg(*aggregations)
        .selectExpr(
            "material",
            "input",
            "path.*",
            "closed",
            "input IS NULL AND path IS DISTINCT FROM before AS improved",
        )
    )
