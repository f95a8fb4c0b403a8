"""Define the two price master tables and sync assembly costs to them.

A master holds one price per assembly. Syncing never inserts rows, and skips assemblies with conflicting prices.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from costloom.functions import money
from costloom.functions.rules import IS_ADDITIVE, ASSEMBLY_KEY
from costloom.functions.sql import holds, aliased_columns, quoted
from costloom.operators.joins import join_lookup
from costloom.operators.updates import update_from

# Metadata written with a changed price: the currency (Taiwan dollar), the location, and the audit user
# ("system update" or "cost recovery").
CURRENCY = "臺幣"
LOCATION = "S"
SYSTEM_USER = "系統更新"
RECOVERY_USER = "成本恢復"


@dataclass(frozen=True)
class PriceMaster:
    """A price master's key and price columns, and the metadata values written to updated rows."""

    table: str
    key: tuple[str, str]
    price: str
    text: str
    stamps: Mapping[str, str]

    def prices(self, rows: DataFrame) -> DataFrame:
        """Select the master's key aliased to `ASSEMBLY_KEY`, with `<table>_price` and `in_<table>`."""
        return rows.selectExpr(
            *self.key_as_assembly,
            f"{self.price} AS {self.table}_price",
            f"true AS in_{self.table}",
        )

    @property
    def key_as_assembly(self) -> list[str]:
        return [f"{column} AS {alias}" for column, alias in zip(self.key, ASSEMBLY_KEY)]

    def keyed(self, assemblies: DataFrame) -> DataFrame:
        """Rename the assembly key columns to the master's key columns."""
        return assemblies.withColumnsRenamed(dict(zip(ASSEMBLY_KEY, self.key)))

    def single_key(
        self, spark: SparkSession, material: str, assembly: str
    ) -> DataFrame:
        """Create a single-row DataFrame containing the given key."""
        key_columns = (
            f"{quoted(value)} AS {name}"
            for name, value in zip(self.key, (material, assembly))
        )
        return spark.range(1, numPartitions=1).selectExpr(*key_columns)

    def assignments(self, price: str, **overrides: str) -> dict[str, str]:
        """Return the column assignments for updating a row to `price`, including its metadata."""
        metadata = {
            column: quoted(value)
            for column, value in {**self.stamps, **overrides}.items()
        }
        return {self.price: price, self.text: money.price_text(price), **metadata}


ASP = PriceMaster(
    "asp",
    ("asp_id", "asp_vendormaterialno"),
    "asp_purprice",
    "asp_pricecal",
    {"asp_currency": CURRENCY, "asp_location": LOCATION, "asp_user": SYSTEM_USER},
)
ASPNUM = PriceMaster(
    "aspnum",
    ("aspnum_id", "aspnum_num"),
    "aspnum_price",
    "aspnum_pricecal",
    {"aspnum_currency": CURRENCY},
)
MASTERS = {master.table: master for master in (ASP, ASPNUM)}

# Column assignments on asp for a repair or a manually entered price. Requires a `new_price` column.
RECOVERY_ASSIGNMENTS = ASP.assignments("new_price", asp_user=RECOVERY_USER)


def assembly_prices(
    pri: DataFrame, scope: str = IS_ADDITIVE, pri_rows: str = "count(*)"
) -> DataFrame:
    """Aggregate the lines matching `scope` into one price per assembly. Null keys are grouped together.

    `ambiguous` is true if the lines have multiple distinct prices, counting null as a value. Otherwise `price`
    is their common price. The aggregation state has a fixed size, so this also works on a stream. For
    pre-aggregated input, pass an expression that counts the underlying lines as `pri_rows`.
    """
    has_conflict = f"{holds('min(pri_clcost) < max(pri_clcost)')} OR count(pri_clcost) NOT IN (0, count(*))"
    aggregations = aliased_columns(
        pri_rows=pri_rows,
        price="min(pri_clcost)",
        max_price="max(pri_clcost)",
        ambiguous=f"({has_conflict})",
    )
    return pri.filter(scope).groupBy(*ASSEMBLY_KEY).agg(*aggregations)


def get_rejected_prices(prices: DataFrame) -> DataFrame:
    """Return the ambiguous rows of `assembly_prices`, which are never synced, with their price range."""
    return prices.filter("ambiguous").selectExpr(
        *ASSEMBLY_KEY, "pri_rows", "price AS min_price", "max_price"
    )


def with_master_prices(rows: DataFrame, **masters: DataFrame) -> DataFrame:
    """Left join each given master's price on the assembly key. `in_<table>` is null for unmatched rows."""
    for table, master_df in masters.items():
        rows = join_lookup(rows, MASTERS[table].prices(master_df), ASSEMBLY_KEY)
    return rows


def sync(
    master: PriceMaster, rows: DataFrame, prices: DataFrame, write_nulls: bool = False
) -> DataFrame:
    """Update each master row with its price from `assembly_prices`.

    Unless `write_nulls` is set, null prices are neither written nor overwritten. The result has the columns
    of the master and of `prices`, plus `old_price`, `changed` and `outcome`.
    """
    differs = money.differs_null_safe if write_nulls else money.differs
    synced_df = update_from(
        rows.selectExpr("*", f"{master.price} AS old_price"),
        master.keyed(prices),
        master.key,
        f"NOT ambiguous AND {differs('price', master.price)}",
        master.assignments("price"),
    )
    outcome = """CASE WHEN NOT matched THEN 'no_source'
                      WHEN ambiguous THEN 'ambiguous'
                      WHEN changed THEN 'updated'
                      ELSE 'unchanged' END"""
    return synced_df.selectExpr("*", f"{outcome} AS outcome")


def sync_additive(master: PriceMaster, rows: DataFrame, prices: DataFrame) -> DataFrame:
    """Run `sync` for the additive update, writing nulls to the detail table (`aspnum`) but not the header (`asp`)."""
    return sync(master, rows, prices, write_nulls=master is ASPNUM)


def find_price_drift(master: PriceMaster, synced_df: DataFrame) -> DataFrame:
    """The rows of a `sync` result whose stored price some line disagreed with, updated or not."""
    has_drift = f"{money.differs('old_price', 'price')} OR {money.differs('old_price', 'max_price')}"
    return synced_df.filter(has_drift).selectExpr(
        f"'{master.table}' AS target_table",
        *master.key_as_assembly,
        "old_price",
        f"{master.price} AS new_price",
        "ambiguous",
    )


def price_changes(
    master: PriceMaster, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Return the rows whose price differs between two versions of a master."""
    old_prices = before.selectExpr(
        *master.key_as_assembly, f"{master.price} AS old_price"
    )
    new_prices = after.selectExpr(
        *master.key_as_assembly, f"{master.price} AS new_price"
    )
    changes = old_prices.join(new_prices, list(ASSEMBLY_KEY)).filter(
        money.differs_null_safe("old_price", "new_price")
    )
    return changes.selectExpr(f"'{master.table}' AS target_table", "*")
