"""Business rules for cost lines: keys, costing modes and the name predicates that select a cost formula."""

from dataclasses import dataclass
from decimal import Decimal

from costloom.functions import money
from costloom.functions.sql import quoted

# Despite its name, pri_customerid holds the material number.
MATERIAL_COLUMN = "pri_customerid"
ASSEMBLY_KEY = (MATERIAL_COLUMN, "pri_assy")
SHEET_KEY = (*ASSEMBLY_KEY, "pri_customer", "pri_date", "pri_length")

# Costing modes: Y1 is weighted, Y2 additive and N not costed. The first two predicates are null-safe, so
# their negations match all other lines.
IS_WEIGHTED = "pri_newcostchk <=> 'Y1'"
IS_ADDITIVE = "pri_newcostchk <=> 'Y2'"
IS_COSTED = "pri_newcostchk IN ('Y1', 'Y2')"
IS_KNOWN_MODE = "pri_newcostchk IN ('Y1', 'Y2', 'N')"

# Values assigned to pri_costflag when a line's cost changes and when its assembly cost is updated.
LINE_CHANGED_FLAGS = {"pri_costflag": "'Y'"}
TOTAL_UPDATED_FLAGS = {"pri_costflag": "'N'"}


@dataclass(frozen=True)
class CostRules:
    """Keywords that classify a cost line, and the SQL predicates built from them.

    The predicates are not mutually exclusive and compare text exactly. They return null for null input, so
    such a line is excluded by both a predicate and its negation.
    """

    defect_rate_prefix: str = "不良率"
    defect_prefix: str = "不良"
    process_prefix: str = "加工"
    braid_prefix: str = "編織"
    commission_prefix: str = "佣金"
    # Packaging, packing, freight, defects and adjustments.
    overhead_prefixes: tuple[str, ...] = ("包", "裝", "運", "不", "調")
    # A unit of volume. Lines with this suffix are priced per carton, and their quantity is pieces per carton.
    divided_suffix: str = "才"
    other_category_prefix: str = "其"
    feet_unit: str = "Feet"
    feet_per_metre: Decimal = Decimal("3.28084")

    def __post_init__(self) -> None:
        # Recalculation relies on this invariant: a defect allowance is never included in its own cost base.
        rate_prefix = self.defect_rate_prefix
        if not (
            rate_prefix.startswith(self.defect_prefix)
            and rate_prefix.startswith(self.overhead_prefixes)
        ):
            raise ValueError(
                "defect rate lines must also count as defect lines and as overheads"
            )

    @property
    def is_defect_rate(self) -> str:
        return _name_starts_with(self.defect_rate_prefix)

    @property
    def is_defect(self) -> str:
        return _name_starts_with(self.defect_prefix)

    @property
    def is_process(self) -> str:
        return _name_starts_with(self.process_prefix)

    @property
    def is_braid(self) -> str:
        return _name_starts_with(self.braid_prefix)

    @property
    def is_commission(self) -> str:
        return _name_starts_with(self.commission_prefix)

    @property
    def is_overhead(self) -> str:
        return _name_starts_with(*self.overhead_prefixes)

    @property
    def is_divided(self) -> str:
        return f"endswith(pri_part, {quoted(self.divided_suffix)})"

    @property
    def is_other(self) -> str:
        return f"startswith(pri_firstname, {quoted(self.other_category_prefix)})"

    @property
    def is_feet(self) -> str:
        return f"(pri_um = {quoted(self.feet_unit)})"

    @property
    def is_ordinary(self) -> str:
        """Predicate for lines whose cost is price times quantity."""
        return f"NOT ({self.is_defect_rate} OR {self.is_commission} OR {self.is_divided} OR {self.is_other})"

    @property
    def in_defect_base(self) -> str:
        """Predicate for lines included in the cost base of an additive defect allowance."""
        return f"NOT ({self.is_overhead} OR {self.is_divided})"

    @property
    def is_material(self) -> str:
        """Predicate for lines included in the weighted average."""
        return f"NOT ({self.is_defect} OR {self.is_process} OR {self.is_braid})"

    def in_line_unit(self, total: str) -> str:
        """Convert a sheet total to the line's unit of measure: per foot if that unit is feet."""
        per_foot = money.quotient(total, f"{self.feet_per_metre:f}BD")
        return f"if({self.is_feet}, {per_foot}, {money.to_money(total)})"


def _name_starts_with(*prefixes: str) -> str:
    return (
        "("
        + " OR ".join(f"startswith(pri_part, {quoted(prefix)})" for prefix in prefixes)
        + ")"
    )


RULES = CostRules()
